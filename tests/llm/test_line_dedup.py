"""Test line deduplication against a brute-force search, and the suffix array against a naive sort."""

import random
from itertools import pairwise
from os.path import commonprefix

import pytest

from staylake.llm.line_dedup import dedup_lines, drop_repeated_lines
from staylake.llm.line_suffixes import build_suffix_array
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_df,
    assert_same_rows,
    random_sentence,
)


def brute_force_line_dedup(rows, min_lines, min_chars, a_word_is_enough=False):
    seen = set()
    for doc_id, text in sorted(rows):
        lines, removed = [] if text is None else text.split("\n"), set()
        for start in range(len(lines)):
            for end in range(start + min_lines, len(lines) + 1):
                run = "\n".join(lines[start:end])
                has_word = a_word_is_enough and any(map(str.isalnum, run))
                if run in seen and (has_word or len(run) + 1 >= min_chars):
                    removed.update(range(start, end))
                seen.add(run)
        deduped_text = "\n".join(
            line for pos, line in enumerate(lines) if pos not in removed
        )
        yield doc_id, text and deduped_text, len(lines), len(removed)


def test_suffix_array_ranks_and_lcp_match_naive_sort(spark, scratch):
    rng = random.Random(0)
    texts = [bytes(rng.choices(b"aaab", k=rng.randint(1, 15))) for _ in range(60)]
    rows = [
        (n, 0, pos, text[pos : pos + 1], 2)
        for n, text in enumerate(texts)
        for pos in range(len(text))
    ]
    lines_df = make_df(
        spark, rows, "row_id long, row_hash long, pos int, line binary, chars int"
    )
    entries = (
        build_suffix_array(lines_df, 1, 1, scratch)
        .entries.select("rank", "copies", "lcp")
        .collect()
    )
    suffixes = sorted(text[pos:] for text in texts for pos in range(len(text)))
    expected = (
        (
            suffixes.index(suffix),
            suffixes.count(suffix),
            len(commonprefix([previous, suffix])),
        )
        for previous, suffix in pairwise([b"", *sorted(set(suffixes))])
    )
    assert_same_rows(entries, expected)


@pytest.mark.parametrize(("min_lines", "min_chars"), [(1, 50), (3, 0)])
def test_removes_later_duplicates_of_runs_meeting_min_length(
    spark, min_lines, min_chars
):
    rng = random.Random(min_lines)
    common_lines = [
        "",
        "}",
        "x" * 48,
        "y" * 49,
        *(random_sentence(rng, rng.randint(1, 9)) for _ in range(4)),
    ]
    line_pool = [*common_lines * 3, *(random_sentence(rng) for _ in range(5))]
    texts = ["\n".join(rng.choices(line_pool, k=rng.randint(1, 8))) for _ in range(150)]
    texts += [
        *EDGE_CASE_TEXTS,
        "again and again\n" * 7,
        f"{texts[0]}\n{random_sentence(rng)}\n{texts[1]}",
    ]
    rows = list(zip(rng.sample(range(1000), len(texts)), texts))
    deduped_df = dedup_lines(make_df(spark, rows), min_lines, min_chars).drop(
        "removed_runs"
    )
    assert_same_rows(
        deduped_df.collect(), brute_force_line_dedup(rows, min_lines, min_chars)
    )


def test_removes_short_duplicate_lines_containing_words_by_default(spark):
    rng = random.Random(4)
    line_pool = [
        "",
        " ",
        "}",
        "* * *",
        "-" * 48,
        "=" * 49,
        "Read more.",
        "ß",
        "漢字",
        "7",
    ]
    texts = [
        "One\nAll rights reserved.\nTwo\n\n}",
        "Three\nAll rights reserved.\nFour\n\n}",
    ]
    texts += [
        "\n".join(rng.choices([*line_pool, random_sentence(rng)], k=1 + n % 4))
        for n in range(100)
    ]
    rows = list(enumerate(texts))
    actual = dedup_lines(make_df(spark, rows)).drop("removed_runs").collect()
    assert (1, "Three\nFour\n\n}", 5, 1) in actual
    assert_same_rows(actual, brute_force_line_dedup(rows, 1, 50, a_word_is_enough=True))


def test_null_ids_sort_last_and_only_documents_emptied_by_dedup_are_dropped(spark):
    line = "A line " * 10
    other_line = "Another line " * 10
    rows = [
        (None, f"{line}\nown"),
        (7, line),
        (8, line),
        *[(9, other_line)] * 2,
        (1, ""),
        (2, None),
    ]
    expected = [(None, "own"), (7, line), *rows[3:]]
    assert_same_rows(drop_repeated_lines(make_df(spark, rows)).collect(), expected)

"""Test substring deduplication against a brute-force count of all sliding windows."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from staylake.llm import queries
from staylake.llm.anchors import WindowShape, find_anchors
from staylake.llm.substring_dedup import remove_duplicate_substrings
from staylake.llm.suffix_sort import multikey_quicksort
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_df,
    make_rows_with_ids,
    assert_same_rows,
)


def brute_force_substring_dedup(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        t[pos : pos + length] for t in texts for pos in range(len(t) - length + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        duplicate_mask = bytearray(len(text))
        for pos in range(len(text) - length + 1):
            if window_counts[text[pos : pos + length]] > 1:
                duplicate_mask[pos : pos + length] = b"x" * length
        deduped = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        yield doc_id, len(text), deduped, [
            run.span() for run in re.finditer(b"x+", duplicate_mask)
        ]


def assert_matches_brute_force(spark, rows, length):
    actual = remove_duplicate_substrings(make_df(spark, rows), length).collect()
    actual = [
        (r.doc_id, r.n_bytes, bytes(r.kept), list(map(tuple, r.spans))) for r in actual
    ]
    assert_same_rows(actual, brute_force_substring_dedup(rows, length))


def generate_random_text(rng, length, alphabet="abcé"):
    return "".join(rng.choices(alphabet, k=length))


def test_multikey_quicksort_sorts_rows():
    keys = np.random.default_rng(0).integers(0, 3, (2000, 7))
    assert keys[multikey_quicksort(keys)].tolist() == sorted(keys.tolist())


@pytest.mark.parametrize("length", [1, 9, 200])
def test_removes_bytes_covered_by_duplicate_windows(spark, length):
    rng = random.Random(length)
    texts = list(EDGE_CASE_TEXTS)
    passage = generate_random_text(rng, 4 * length, "abcd")
    for _ in range(60):
        start = rng.randrange(2 * length)
        size = rng.choice([-1, 0, 1, length]) + length
        pattern = generate_random_text(rng, rng.choice([1, 2, 7, 50, 90, 150]))
        periodic_text = (pattern * 3 * length)[: rng.randrange(3 * length)]
        texts.append(
            passage[start : start + size]
            + 2 * generate_random_text(rng, rng.randint(0, 9))
            + periodic_text
        )
    unique_text = generate_random_text(rng, 2 * length, "wxyz")
    texts += [
        unique_text,
        unique_text[: length - 1],
        unique_text[length - 1 : 2 * length - 2],
        "p",
        "q",
        "r",
    ]
    assert_matches_brute_force(spark, make_rows_with_ids(texts), length)


def test_detects_duplicates_across_bucket_boundaries(spark):
    rng = random.Random(5)
    texts = (
        f"{generate_random_text(rng, 12, 'xyz')}a common line{generate_random_text(rng, 12, 'xyz')}"
        for _ in range(25_000)
    )
    assert_matches_brute_force(spark, list(enumerate(texts)), 23)


def test_long_periodic_text_produces_few_anchors(spark):
    data = np.full(1_000_000, ord("a"), np.uint8)
    anchors = find_anchors(data, np.array([0, len(data)]), WindowShape(200))
    assert sum(len(batch.start) for batch in anchors) < len(data) / 150
    rows = [(1, "b" + "a" * 300_000 + "c"), (2, "ab " * 50_000), (3, "z" * 200)]
    assert_matches_brute_force(spark, rows, 200)


def test_sample_corpus_dedup_matches_brute_force(spark, sample, sample_texts):
    expected = (
        (
            doc_id,
            size,
            size - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for doc_id, size, deduped, spans in brute_force_substring_dedup(
            sample_texts.items(), 200
        )
    )
    assert_same_rows(queries.repeated_passages(spark, sample).collect(), expected)

"""Deduplicate repeated runs of lines using only DataFrame operations.

Suffixes that start with the same run of lines form an interval of the suffix array. The minimum
longest common prefix (LCP) within the interval is the length of the run they all share. The
earliest suffix in the interval is kept as the original, and the run is removed from the others.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylake.functions.sql import listed, aliased_columns
from staylake.llm.corpus import (
    ROW_KEY,
    build_row_key,
    unwrap_row_struct,
    coalesce_text,
    wrap_row_struct,
)
from staylake.llm.line_suffixes import POSITION_KEY, SuffixArray, build_suffix_array
from staylake.operators.joins import lookup
from staylake.sources.folders import Scratch, stored

_LINES = r"split(text, '\n', -1)"
_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_WORD_CHARACTER = r"r'[\p{L}\p{N}]'"
_MIN_WORDLESS_CHARS = 50


def dedup_lines(
    documents: DataFrame, min_lines: int = 1, min_chars: int | None = None
) -> DataFrame:
    """Remove every run of lines that also starts earlier in the corpus.

    Lines are split on line feeds and compared exactly. A run needs at least ``min_lines`` lines. It
    must also contain a letter or digit, or have at least 50 characters, counting one per line
    ending, so a blank line or lone brace is only removed as part of a longer run. If ``min_chars``
    is set, every run needs that many characters instead. Earlier means in a document with a smaller
    id, or at a lower position in the same document; occurrences may overlap.

    Every row is returned with its remaining ``text``, original ``n_lines``, ``n_lines_removed`` and
    the maximal ``removed_runs``, with zero-based line numbers. Null text stays null and has no
    lines. Rows with the same id and text are treated as one document and get the same result.
    """
    return unwrap_row_struct(
        _with_duplicate_runs(documents, min_lines, min_chars),
        text=_remove_runs_from_text(),
        n_lines=F.expr(f"IF(text IS NULL, 0L, size({_LINES}))"),
        n_lines_removed=F.expr(
            "aggregate(runs, 0L, (total, run) -> total + run.n_lines)"
        ),
        removed_runs=F.col("runs"),
    )


def drop_repeated_lines(
    documents: DataFrame, min_lines: int = 1, min_chars: int | None = None
) -> DataFrame:
    """Deduplicate like ``dedup_lines``, but omit the statistics and drop rows that become blank."""
    with_runs = _with_duplicate_runs(documents, min_lines, min_chars)
    # The explode blocks filter pushdown, so the remaining text is not computed a second time.
    deduplicated = with_runs.select(
        "row", "runs", F.explode(F.array(_remove_runs_from_text())).alias("text")
    )
    return unwrap_row_struct(
        deduplicated.filter(r"size(runs) = 0 OR text RLIKE r'\S'"), text=F.col("text")
    )


def _with_duplicate_runs(
    documents: DataFrame, min_lines: int, min_chars: int | None
) -> DataFrame:
    """Return each ``row`` with its ``text`` and the duplicate ``runs`` to remove."""
    chars_expr = "length(l) + 1"
    if min_chars is None:
        # A line containing a letter or digit counts as long enough to be a run on its own.
        min_chars = _MIN_WORDLESS_CHARS
        chars_expr = f"IF(length(l) >= {min_chars} OR l RLIKE {_WORD_CHARACTER}, {min_chars}, {chars_expr})"
    with Scratch(documents.sparkSession) as scratch:
        lines = scratch.keep(_assign_line_ids(documents, chars_expr))
        suffix_array = build_suffix_array(lines, min_lines, min_chars, scratch)
        duplicate_runs = stored(
            _merge_overlapping_runs(_find_duplicate_runs(suffix_array))
        )
    with_runs = lookup(
        wrap_row_struct(documents, *build_row_key()), duplicate_runs, ROW_KEY
    )
    return with_runs.selectExpr(
        "row", "string(row.text) AS text", "coalesce(runs, array()) AS runs"
    )


def _remove_runs_from_text() -> Column:
    starts = "array_prepend(transform(runs, run -> run.first_line + run.n_lines), 0)"
    ends = "array_append(runs.first_line, size(lines))"
    retained_slices = f"zip_with({starts}, {ends}, (start, end) -> slice(lines, start + 1, end - start))"
    # Bind the lines to a lambda variable so the text is split once rather than once per run.
    rejoined = rf"transform(array({_LINES}), lines -> array_join(flatten({retained_slices}), '\n'))[0]"
    return F.expr(f"IF(size(runs) = 0, text, {rejoined})")


def _assign_line_ids(documents: DataFrame, chars_expr: str) -> DataFrame:
    """Return each line's position, id and ``chars``, which is ``chars_expr`` of the line ``l``."""
    line_structs = f"transform({_LINES}, l -> struct(unhex(md5(l)) AS line, {chars_expr} AS chars))"
    return (
        documents.filter("text IS NOT NULL")
        .select(*build_row_key(), coalesce_text().alias("text"))
        .selectExpr(*ROW_KEY, f"{line_structs} AS lines")
        .dropDuplicates(ROW_KEY)
        .selectExpr(*ROW_KEY, "posexplode(lines)")
        .select(*POSITION_KEY, "col.*")
    )


def _find_duplicate_runs(suffix_array: SuffixArray) -> DataFrame:
    """Return the position and length of every occurrence of a run except the earliest."""
    entries = suffix_array.entries.selectExpr(
        "*", "explode(first.depths) AS depth"
    ).selectExpr(
        "*",
        "IF(lcp < depth, rank, NULL) AS opening",
        f"rank DIV {suffix_array.band} AS band",
    )
    previous_start = f"max(last) OVER (PARTITION BY depth ORDER BY band {_PRECEDING_ROWS_FRAME}) AS carried"
    bands = entries.groupBy("depth", "band").agg(*aliased_columns(last="max(opening)"))
    start_in_band = "max(opening) OVER (PARTITION BY depth, band ORDER BY rank)"
    members = entries.join(
        bands.selectExpr("depth", "band", previous_start), ["depth", "band"]
    )
    members = members.selectExpr(
        "*", f"coalesce({start_in_band}, carried) AS opened_at"
    )
    aggregations = aliased_columns(
        copies="sum(copies)",
        original=f"min(struct({listed(f'first.{name}' for name in POSITION_KEY)}))",
        n_lines="min(IF(opening IS NULL, lcp, first.rest))",
    )
    interval_key = ["depth", "opened_at"]
    intervals = members.groupBy(interval_key).agg(*aggregations).filter("copies > 1")
    duplicates = lookup(
        members.select("rank", *interval_key), intervals, interval_key, "inner"
    )
    is_duplicate = f"struct({listed(POSITION_KEY)}) != original"
    return lookup(
        suffix_array.suffixes, duplicates, "rank", "inner", is_duplicate
    ).select(*POSITION_KEY, "n_lines")


def _merge_overlapping_runs(duplicate_runs: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent runs into one sorted ``runs`` array per document."""
    document_window = f"PARTITION BY {listed(ROW_KEY)} ORDER BY pos"
    previous_end = (
        f"max(pos + n_lines) OVER ({document_window} {_PRECEDING_ROWS_FRAME})"
    )
    return (
        duplicate_runs.selectExpr(
            "*", f"IF(pos <= {previous_end}, NULL, pos) AS opening"
        )
        .selectExpr("*", f"max(opening) OVER ({document_window}) AS first_line")
        .groupBy(*ROW_KEY, "first_line")
        .agg(*aliased_columns(n_lines="max(pos + n_lines) - first_line"))
        .groupBy(ROW_KEY)
        .agg(
            *aliased_columns(
                runs="sort_array(collect_list(struct(first_line, n_lines)))"
            )
        )
    )

"""Build a suffix array of a corpus's line sequences by prefix doubling in DataFrame operations.

A line that occurs only once cannot be part of a repeat, so only *stretches* of consecutive repeated
lines are indexed, and each suffix ends where its stretch does. A suffix's ``rank`` is the number of
suffixes known to be smaller. Each pass doubles the number of lines that the ranks account for
(Manber and Myers, 1993), and stretches whose ranks are all final are skipped in later passes.

Running totals are computed within bands of ranks and then across the band totals. This limits each
window partition to about the square root of the suffix count, however skewed the lines are.
"""

from dataclasses import dataclass
from itertools import count
from math import isqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.functions.sql import listed, aliased_columns
from staylake.llm.corpus import ROW_KEY
from staylake.operators.frames import union_all
from staylake.operators.joins import lookup
from staylake.sources.folders import Scratch

# Start position of a suffix. Sorting by these columns puts earlier positions first.
POSITION_KEY = [*ROW_KEY, "pos"]

_PARTITION_BY_DOCUMENT = f"PARTITION BY {listed(ROW_KEY)}"
_PARTITION_BY_STRETCH = f"{_PARTITION_BY_DOCUMENT}, stretch"


@dataclass(frozen=True)
class SuffixArray:
    """Ranked ``suffixes``, where equal suffixes share a rank, and ``entries``, one per rank.

    Each entry has its number of ``copies``, the ``first`` occurrence, and ``lcp``, the length in
    lines of its longest common prefix with the previous entry. ``band`` is the ranks per band.

    ``rest`` is a suffix's length in lines. Its ``depths`` are the lengths of the prefixes that
    qualify as a run but would not without their first line or without their last. These cover every
    longer run, and there are at most two of them per line of the corpus.
    """

    suffixes: DataFrame
    entries: DataFrame
    band: int


def build_suffix_array(
    lines: DataFrame, min_lines: int, min_chars: int, scratch: Scratch
) -> SuffixArray:
    """Build a suffix array from rows with ``POSITION_KEY``, a binary ``line`` id and ``chars``."""
    repeated = (
        lines.groupBy("line")
        .agg(*aliased_columns(members="count(*)"))
        .filter("members > 1")
    )
    repeated = scratch.keep(repeated)
    n_suffixes = repeated.agg(F.sum("members")).first()[0] or 0
    initial_group = repeated.selectExpr(
        "0L AS rank", f"{n_suffixes}L AS size", "line AS next", "members"
    )
    ranks = _split_rank_groups(initial_group, "substring(hex(next), 1, 3)")
    ranks = ranks.selectExpr("next AS line", "new_rank AS rank", "members AS size")
    initial_suffixes = _init_suffixes(
        lookup(lines, ranks, "line", "inner"), min_lines, min_chars
    )
    band_size = isqrt(n_suffixes) // 4 + 1
    suffixes = _rank_by_prefix_doubling(initial_suffixes, band_size, scratch)
    return SuffixArray(suffixes, _entries(suffixes, scratch), band_size)


def _init_suffixes(lines: DataFrame, min_lines: int, min_chars: int) -> DataFrame:
    """Create a suffix for each repeated line. ``names`` records its rank after each pass."""
    min_chars_frame = f"RANGE BETWEEN CURRENT ROW AND {max(min_chars, 1) - 1} FOLLOWING"
    length_columns = aliased_columns(
        rest=f"max(pos) OVER ({_PARTITION_BY_STRETCH}) - pos + 1",
        chars_left=f"sum(chars) OVER ({_PARTITION_BY_STRETCH}) - offset",
        enough=f"greatest(count(*) OVER ({_PARTITION_BY_STRETCH} ORDER BY offset {min_chars_frame}), {min_lines})",
    )
    min_depth = (
        f"IF(chars_left >= {min_chars} AND rest >= enough, int(enough), NULL) AS need"
    )
    max_depth = f"greatest(need, coalesce(lead(need) OVER ({_PARTITION_BY_STRETCH} ORDER BY pos), rest))"
    columns = aliased_columns(
        depths=f"sequence(need, {max_depth})", names="array(rank)"
    )
    return (
        lines.selectExpr(
            "*",
            f"pos - row_number() OVER ({_PARTITION_BY_DOCUMENT} ORDER BY pos) AS stretch",
        )
        .selectExpr(
            "*",
            f"sum(chars) OVER ({_PARTITION_BY_STRETCH} ORDER BY pos) - chars AS offset",
        )
        .select("*", *length_columns)
        .selectExpr("*", min_depth)
        .select(*POSITION_KEY, "stretch", "rest", "rank", "size", *columns)
    )


def _rank_by_prefix_doubling(
    suffixes: DataFrame, band_size: int, scratch: Scratch
) -> DataFrame:
    """Refine first-line ranks into full-suffix ranks; ``size`` counts suffixes sharing a rank."""
    finished = []
    stretch_window = f"{_PARTITION_BY_STRETCH} ORDER BY pos"
    full_window = (
        f"{stretch_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    updated_columns = aliased_columns(
        rank="coalesce(new_rank, rank)",
        size="coalesce(members, size)",
        names="IF(new_rank IS NULL, names, array_append(names, new_rank))",
    )
    for level in count():
        next_rank = f"IF(size > 1, lead(rank, {1 << level}) OVER ({stretch_window}), NULL) AS next"
        is_unresolved = (
            f"bool_or(size > 1 AND rest > {1 << level}) OVER ({full_window}) AS is_open"
        )
        paired = scratch.keep(suffixes.selectExpr("*", next_rank, is_unresolved))
        finished.append(paired.filter("NOT is_open"))
        unresolved = paired.filter("is_open")
        if unresolved.isEmpty():
            return union_all(finished).select(
                *POSITION_KEY, "rest", "depths", "rank", "names"
            )
        pairs = paired.filter("next IS NOT NULL").groupBy("rank", "size", "next")
        ranks = _split_rank_groups(
            pairs.agg(*aliased_columns(members="count(*)")), f"next DIV {band_size}"
        )
        joined = lookup(unresolved, ranks, ["rank", "next"])
        suffixes = joined.select(
            *POSITION_KEY, "stretch", "rest", "depths", *updated_columns
        )


def _split_rank_groups(counts: DataFrame, band_expr: str) -> DataFrame:
    """Split each rank group by ``next`` and compute a ``new_rank`` for each subgroup's ``members``.

    Ranks are counted back from the end of the group, so exhausted suffixes still sort first.
    """
    banded = counts.selectExpr("*", f"{band_expr} AS band")
    later_bands_total = (
        "sum(total) OVER (PARTITION BY rank ORDER BY band DESC) - total AS beyond"
    )
    bands = banded.groupBy("rank", "band").agg(*aliased_columns(total="sum(members)"))
    running_total = "sum(members) OVER (PARTITION BY rank, band ORDER BY next DESC)"
    return banded.join(
        bands.selectExpr("rank", "band", later_bands_total), ["rank", "band"]
    ).selectExpr(
        "rank", "next", f"rank + size - beyond - {running_total} AS new_rank", "members"
    )


def _entries(suffixes: DataFrame, scratch: Scratch) -> DataFrame:
    suffix = f"struct({listed(POSITION_KEY)}, rest, depths, names)"
    entries = suffixes.groupBy("rank").agg(
        *aliased_columns(copies="count(*)", first=f"min({suffix})")
    )
    entries = scratch.keep(entries)
    previous = entries.selectExpr("rank + copies AS rank", "first AS a")
    adjacent_pairs = previous.join(entries.selectExpr("rank", "first AS b"), "rank")
    suffixes_by_position = suffixes.selectExpr(*POSITION_KEY, f"{suffix} AS suffix")
    lcp_lengths = _compute_lcp(adjacent_pairs, suffixes_by_position, scratch)
    return scratch.keep(entries.join(lcp_lengths, "rank", "left").fillna(0, ["lcp"]))


def _compute_lcp(
    pairs: DataFrame, suffixes_by_position: DataFrame, scratch: Scratch
) -> DataFrame:
    """Compute the ``lcp`` of suffixes ``a`` and ``b`` without comparing their lines.

    Suffixes that still shared a rank after k passes match on their first 2**k lines. Both advance
    by that many lines and are compared again, with a smaller k each time.
    """
    n_shared_ranks = "size(filter(zip_with(a.names, b.names, (one, other) -> one = other), same -> same))"
    step = "IF(shared = 0, 0, least(shiftleft(1, shared - 1), a.rest)) AS step"
    updated_columns = aliased_columns(
        lcp="lcp + step", goes_on="shared > 1 AND step < least(a.rest, b.rest)"
    )
    finished = []
    pairs = pairs.withColumn("lcp", F.lit(0))
    while True:
        compared = pairs.selectExpr("*", f"{n_shared_ranks} AS shared").selectExpr(
            "*", step
        )
        next_positions = (
            f"struct({s}.row_id, {s}.row_hash, {s}.pos + step AS pos) AS {s}"
            for s in "ab"
        )
        compared = scratch.keep(
            compared.select("rank", *updated_columns, *map(F.expr, next_positions))
        )
        finished.append(compared.filter("NOT goes_on").select("rank", "lcp"))
        pairs = compared.filter("goes_on").drop("goes_on")
        if pairs.isEmpty():
            return union_all(finished)
        for side in "ab":
            joined = lookup(
                pairs.select("*", f"{side}.*"),
                suffixes_by_position,
                POSITION_KEY,
                "inner",
            )
            pairs = joined.drop(side, *POSITION_KEY).withColumnRenamed("suffix", side)

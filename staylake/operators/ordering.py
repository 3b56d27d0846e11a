"""Rank, median and lag operators that avoid sorting a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from staylake.functions.measures import safe_divide
from staylake.functions.sql import listed, aliased_columns
from staylake.operators.joins import lookup

# Bucket width in dollars. At cent precision, a bucket holds at most 100,000 distinct amounts.
_BAND_WIDTH = 1000


def compute_rank_counts(
    df: DataFrame, group_cols: Sequence[str], amount_col: str
) -> DataFrame:
    """Count the rows ``below``, ``equal`` to and ``above`` each distinct amount in its group.

    ``without`` is the group's count of null amounts. Rows are pre-aggregated by amount. One window
    then runs within each amount bucket and another over the bucket totals, so neither grows with
    the row count.
    """
    bucket_fields = listed([*group_cols, f"floor({amount_col} / {_BAND_WIDTH}) AS _no"])
    counts_df = df.groupBy(*group_cols, amount_col).agg(
        *aliased_columns(
            equal=f"count({amount_col})",
            _nulls=f"count_if({amount_col} IS NULL)",
            _band=f"struct({bucket_fields})",
        )
    )
    partition_by = (
        f"PARTITION BY {listed(f'_band.{name}' for name in group_cols)}"
        if group_cols
        else ""
    )
    buckets_df = counts_df.groupBy("_band").agg(
        *aliased_columns(_rows="sum(equal)", _nulls="sum(_nulls)")
    )
    bucket_totals = aliased_columns(
        _start=f"sum(_rows) OVER ({partition_by} ORDER BY _band._no) - _rows",
        _total=f"sum(_rows) OVER ({partition_by})",
        without=f"sum(_nulls) OVER ({partition_by})",
    )
    rank_counts = aliased_columns(
        below="_start + _within - equal", above="_total - _start - _within"
    )
    return (
        counts_df.selectExpr(
            "*",
            f"sum(equal) OVER (PARTITION BY _band ORDER BY {amount_col}) AS _within",
        )
        .join(buckets_df.select("_band", *bucket_totals), "_band")
        .select(*group_cols, amount_col, "equal", *rank_counts, "without")
    )


def rank_by_amount(df: DataFrame, amount_col: str, rank_col: str) -> DataFrame:
    """Add ``rank_col``: 1 plus the number of rows with a greater amount; null for null amounts."""
    ranks_df = compute_rank_counts(df, [], amount_col).selectExpr(
        amount_col, f"above + 1 AS {rank_col}"
    )
    return lookup(df, ranks_df, amount_col)


def summarize_amounts(
    df: DataFrame, group_cols: Sequence[str], amount_col: str
) -> DataFrame:
    """Compute the ``mean`` and exact ``median`` amount per group.

    Also returns the row count (``members``) and the non-null count (``amounts``).
    """
    median_candidate = f"IF(abs(below - above) <= equal, {amount_col}, NULL)"
    aggregations = aliased_columns(
        members="sum(equal) + max(without)",
        amounts="sum(equal)",
        mean=safe_divide(f"sum({amount_col} * equal)", "sum(equal)"),
        median=f"double((min({median_candidate}) + max({median_candidate})) / 2)",
    )
    return (
        compute_rank_counts(df, group_cols, amount_col)
        .groupBy(*group_cols)
        .agg(*aggregations)
    )


def with_previous(
    df: DataFrame,
    key: str,
    order_cols: Sequence[str],
    levels: int,
    columns: Sequence[str],
) -> DataFrame:
    """Add ``previous``: a struct of the preceding row's ``columns``, or null for a key's first row.

    Equivalent to ``lag`` for keys too large to sort in one task. Rows are first partitioned by the
    key and the first ``levels`` ordering columns. Only each partition's first and last rows enter
    the next, coarser window. Interior rows are salted with their own hashes to avoid skew.
    """
    lagged_df = df.selectExpr("*", "NULL AS previous", "bigint(NULL) AS _aside")
    for depth in range(levels, -1, -1):
        partition_cols = listed([key, *order_cols[:depth], "_aside"])
        window = f"OVER (PARTITION BY {partition_cols} ORDER BY {listed(order_cols[depth:])})"
        is_interior = f"lag(true) {window} AND lead(true) {window}"
        lagged_df = lagged_df.selectExpr(
            *df.columns,
            f"coalesce(previous, lag(struct({listed(columns)})) {window}) AS previous",
            f"coalesce(_aside, IF({is_interior}, xxhash64({listed(order_cols)}), NULL)) AS _aside",
        )
    return lagged_df.drop("_aside")

"""Deduplication to the latest record per key.

Records are ordered by ``ingestion_date``, then ``arrived_at``, then the remaining columns from left
to right, with nulls lowest, and the greatest is kept. This is a total order on distinct rows, so
the result is deterministic regardless of input order or batch boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from staylake.functions.sql import listed, aliased_columns
from staylake.operators.frames import Key, key_columns
from staylake.operators.sieve import Sieve

RECENCY_COLUMNS = ("ingestion_date", "arrived_at")

# Up to this size, shuffling the input is cheaper than rescanning it. Affects performance only.
FEW_BYTES = 128 << 10


def get_ordering_columns(
    columns: Sequence[str], key: Key, recency: Sequence[str] = RECENCY_COLUMNS
) -> list[str]:
    """Return the columns that order records within a key, most significant first."""
    excluded = {*key_columns(key), *recency}
    return [*recency, *(name for name in columns if name not in excluded)]


def latest(
    df: DataFrame,
    key: Key,
    columns: Sequence[str] | None = None,
    recency: Sequence[str] = RECENCY_COLUMNS,
) -> DataFrame:
    """Return the latest record per key, optionally selecting only the key and ``columns``.

    Hot keys cause no skew: Spark applies the rank filter within each task before the shuffle (a
    partial ``WindowGroupLimit``), so each task emits one row per key. Passing ``columns`` reduces
    the shuffle size: ordering columns after the last selected one are pruned, since they only
    break ties between rows with identical output values.
    """
    keys = key_columns(key)
    output_cols = df.columns if columns is None else [*keys, *columns]
    order_cols = get_ordering_columns(df.columns, keys, recency)
    while len(order_cols) > len(recency) and order_cols[-1] not in output_cols:
        order_cols.pop()
    row_number = f"""row_number() OVER (
        PARTITION BY {_sort_prefix(keys)}, {listed(keys)}
        ORDER BY {listed(f"{name} DESC NULLS LAST" for name in order_cols)}
    )"""
    return (
        df.selectExpr(*output_cols, f"{row_number} AS _age")
        .filter("_age = 1")
        .drop("_age")
    )


def latest_with_minimal_shuffle(df: DataFrame, key: Key) -> DataFrame:
    """Apply ``latest`` to wide rows with mostly unique keys, shuffling only possible duplicates.

    Unless it is small, the input is scanned three times, so it should be backed by files.
    """
    estimated_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    if estimated_bytes <= FEW_BYTES:
        return latest(df, key)
    duplicate_filter = Sieve.of_repeated(df, key)
    return duplicate_filter.others(df).unionByName(
        latest(duplicate_filter.candidates(df), key)
    )


def latest_with_count(df: DataFrame, key: str) -> DataFrame:
    """Return each key's latest record and record count (``deliveries``) in one aggregation."""
    order_cols = listed(get_ordering_columns(df.columns, key))
    latest_df = df.groupBy(*aliased_columns(_hash=_sort_prefix([key])), key).agg(
        *aliased_columns(_latest=f"max(struct({order_cols}))", deliveries="count(*)")
    )
    output_cols = (name if name == key else f"_latest.{name}" for name in df.columns)
    return latest_df.selectExpr(*output_cols, "deliveries")


def get_superseded_records(
    left_df: DataFrame, right_df: DataFrame, key: str
) -> DataFrame:
    """Return the older record for each key in both inputs. Keys must be unique within each."""
    record_struct = f"struct({listed(get_ordering_columns(left_df.columns, key))})"
    return (
        left_df.selectExpr(key, f"{record_struct} AS _one")
        .join(right_df.selectExpr(key, f"{record_struct} AS _other"), key)
        .selectExpr(key, "least(_one, _other) AS _earlier")
        .selectExpr(
            *(name if name == key else f"_earlier.{name}" for name in left_df.columns)
        )
    )


def _sort_prefix(keys: Sequence[str]) -> str:
    """Build a key hash to sort by first. IDs share long prefixes, so hashes sort much faster."""
    return f"xxhash64({listed(keys)})"

"""Joins for potentially skewed keys.

None of them forces a broadcast, because listings and hosts grow with the marketplace. Spark
broadcasts a side if it is small enough, and otherwise shuffles both and splits skewed partitions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.functions.sql import listed, aliased_columns, quoted
from staylake.operators.frames import Key, key_columns


def lookup(
    df: DataFrame, table: DataFrame, key: Key, how: str = "left", where: str = "true"
) -> DataFrame:
    """Equi-join ``df`` to ``table`` so that Spark can always split hot keys of ``df`` across tasks.

    Adaptive query execution splits a skewed partition only if both sides come directly from a
    shuffle and nothing downstream relies on the join's partitioning. An aggregation on the same key
    before or after the join silently prevents that. Adding the key's hash to the join key forces
    dedicated shuffles without changing the result. If neither side can be skewed, use a plain
    join, which reuses the existing partitioning.

    The key must have the same type on both sides. The result has the columns of ``df``, then the
    non-key columns of ``table``. ``where`` is an extra join condition and may reference both sides.
    """
    columns = key_columns(key)
    key_hash = f"xxhash64({listed(map(quoted, columns))}) AS _key_hash"
    left_df, right_df = (side.selectExpr("*", key_hash) for side in (df, table))
    renames = {name: f"_table_{name}" for name in ("_key_hash", *columns)}
    equalities = [
        f"{quoted(left_col)} = {quoted(right_col)}"
        for left_col, right_col in renames.items()
    ]
    condition = F.expr(" AND ".join([*equalities, f"({where})"]))
    joined_df = left_df.join(right_df.withColumnsRenamed(renames), condition, how)
    return joined_df.drop("_key_hash", *renames.values())


def semi_join(df: DataFrame, table: DataFrame, key: Key) -> DataFrame:
    """Return the rows whose key exists in ``table``."""
    return lookup(df, table.select(key_columns(key)).distinct(), key, "left_semi")


def anti_join(df: DataFrame, table: DataFrame, key: Key) -> DataFrame:
    """Return the rows whose key is null or does not exist in ``table``."""
    return lookup(df, table.select(key_columns(key)).distinct(), key, "left_anti")


def flag_matches(df: DataFrame, table: DataFrame, key: str, flag_col: str) -> DataFrame:
    """Add a boolean ``flag_col`` indicating whether each row's key exists in ``table``."""
    keys_df = table.select(key).distinct().withColumn(flag_col, F.lit(True))
    return lookup(df, keys_df, key).withColumn(flag_col, F.isnotnull(flag_col))


def count_matches(
    df: DataFrame, table: DataFrame, key: str, count_col: str
) -> DataFrame:
    """Add ``count_col`` with each row's fan-out (at least 1) in a left join with ``table``.

    Aggregations can then weight the row instead of duplicating it, which stays linear even if a key
    is hot on both sides. Only the duplicate keys of ``table`` are joined.
    """
    duplicate_keys_df = (
        table.groupBy(key)
        .agg(*aliased_columns(**{count_col: "count(*)"}))
        .filter(f"{count_col} > 1")
    )
    return lookup(df, duplicate_keys_df, key).fillna(1, [count_col])

"""Helpers for creating and combining DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from staylake.functions.sql import aliased_columns

# A single column name, or several for a composite key.
Key = str | Sequence[str]


def key_columns(key: Key) -> list[str]:
    """Return a key as a list of column names."""
    return [key] if isinstance(key, str) else list(key)


def create_small_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting a Python worker."""
    struct = StructType.fromDDL(schema)
    columns = {name: [row[i] for row in rows] for i, name in enumerate(struct.names)}
    return spark.createDataFrame(pa.table(columns), struct)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def sum_by_key(df: DataFrame, key: Key) -> DataFrame:
    """Group by key and sum all other columns, preserving their data types."""
    keys = key_columns(key)
    sums = {
        name: f"cast(sum({name}) AS {dtype})"
        for name, dtype in df.dtypes
        if name not in keys
    }
    return df.groupBy(keys).agg(*aliased_columns(**sums))

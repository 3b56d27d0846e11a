"""Helpers for reading a corpus, building row keys and attaching results to the input rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.functions.sql import quoted
from staylake.sources.raw import table_location

MAX_ID = (1 << 63) - 1

# Names of the columns returned by ``build_row_key``.
ROW_KEY = ["row_id", "row_hash"]


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read a table such as ``documents``, ``pages`` or ``benchmark`` from a source folder."""
    return spark.read.parquet(table_location(source, name))


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def coalesce_text(column: str = "text") -> Column:
    """Cast a column to string and replace nulls with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` as a long and ``text`` as a non-null string."""
    return documents.select(F.col("doc_id").cast("long"), coalesce_text().alias("text"))


def text_id() -> Column:
    """Return the 16-byte MD5 digest of the text."""
    return F.unhex(F.md5(coalesce_text())).alias("text_id")


def build_row_key() -> list[Column]:
    """Build a composite key that sorts by document id and identifies each (id, text) pair."""
    return [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_ID)).alias("row_id"),
        F.xxhash64(coalesce_text()).alias("row_hash"),
    ]


def wrap_row_struct(df: DataFrame, *temp_cols: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions with ``temp_cols``."""
    return df.select(F.struct("*").alias("row"), *temp_cols)


def unwrap_row_struct(df: DataFrame, **new_cols: Column) -> DataFrame:
    """Flatten the ``row`` struct and append ``new_cols``, replacing columns of the same name."""
    passthrough_cols = (
        name for name in df.schema["row"].dataType.names if name.lower() not in new_cols
    )
    return df.select(
        *(F.col(f"row.{quoted(name)}") for name in passthrough_cols),
        *(column.alias(name) for name, column in new_cols.items()),
    )

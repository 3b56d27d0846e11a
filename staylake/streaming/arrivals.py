"""Stream raw tables to process newly arriving files or backfill from existing ones."""

import math
import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from staylake.session import map_concurrently
from staylake.sources.folders import CommitLog
from staylake.sources.raw import (
    UNLIMITED_FILE_AGE,
    MAX_BATCH_BYTES,
    list_files,
    table_location,
)
from staylake.sources.warehouse import Warehouse

# Files per micro-batch when splitting a table, so each batch is spread across several tasks.
_FILES_PER_BATCH = 4
_POLL_SECONDS = 0.05


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Read existing and newly arriving Parquet files in a folder as a stream.

    Each micro-batch reads as many whole files as fit in ``max_batch_bytes``, and at least one.
    """
    reader = spark.readStream.schema(schema)
    return reader.options(
        maxFileAge=UNLIMITED_FILE_AGE, maxBytesPerTrigger=max_batch_bytes
    ).parquet(folder)


def run_until_caught_up(job: DataStreamWriter) -> None:
    """Start a job from its checkpoint, process all available data, and stop."""
    job.trigger(availableNow=True).start().awaitTermination()


def run_one_batch(job: DataStreamWriter) -> None:
    """Start a job from its checkpoint and stop it after at most one normal-sized micro-batch."""
    # Trigger.Once would ignore the source's batch size limit.
    query = job.trigger(processingTime="36500 days").start()
    try:
        while not query.awaitTermination(_POLL_SECONDS):
            if query.status["message"].startswith("Waiting"):
                break
    finally:
        query.stop()


def backfill(
    warehouse: Warehouse,
    source: str,
    schemas: Mapping[str, StructType | str],
    job: Callable[..., DataStreamWriter],
    min_batches: int = 3,
    max_batch_bytes: int = MAX_BATCH_BYTES,
    recut: bool = False,
) -> None:
    """Run a streaming job over entire tables in a source folder, reading them in place.

    ``job`` takes one stream per table named in ``schemas``. It is stopped after its first batch
    and resumed from its checkpoint to surface recovery bugs early. A failed backfill resumes when
    called again.

    Each batch reads at most ``max_batch_bytes`` per table, or less if needed to produce
    ``min_batches``. A file cannot span batches, so a single-file table is read in one batch unless
    ``recut`` is set, which first copies it into several files in the warehouse.
    """
    spark = warehouse.spark

    def get_file_stats(location: str) -> tuple[int, int]:
        return (
            list_files(spark, location)
            .selectExpr("count(*)", "nvl(sum(length), 0)")
            .first()
        )

    def read_table_stream(name: str) -> DataFrame:
        location = table_location(source, name)
        num_files, total_bytes = get_file_stats(location)
        if recut and num_files == 1:
            df = spark.read.schema(schemas[name]).parquet(location)
            copy_path = f"backlog/{name}"
            location = _split_into_files(
                df, f"{warehouse.root}/{copy_path}", min_batches * _FILES_PER_BATCH
            )
            num_files, total_bytes = get_file_stats(location)
        batch_bytes = (
            max((total_bytes - 1) // (min_batches - 1), 1)
            if min_batches > 1
            else max_batch_bytes
        )
        return read_parquet_stream(
            spark,
            _to_glob_pattern(location),
            schemas[name],
            min(batch_bytes, max_batch_bytes),
        )

    writer = job(*map_concurrently(spark, read_table_stream, schemas))
    run_one_batch(writer)
    run_until_caught_up(writer)


def _to_glob_pattern(location: str) -> str:
    """Return a glob matching only this path, as a file source needs one to read a single file."""
    return f"{location[:-1]}[{location[-1]}]"


def _split_into_files(df: DataFrame, folder: str, num_files: int) -> str:
    """Copy ``df`` into about ``num_files`` files without a shuffle, and return their location."""
    commit_log = CommitLog(df.sparkSession, folder)
    if not commit_log.last_number():
        location = f"{folder}/{uuid.uuid4().hex}"
        df.write.option("maxRecordsPerFile", math.ceil(df.count() / num_files)).parquet(
            location
        )
        commit_log.write(1, {"location": location})
    return commit_log.read(1)["location"]

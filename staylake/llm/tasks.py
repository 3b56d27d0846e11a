"""Helpers for running Python functions on size-bounded Arrow batches in Spark tasks."""

import ctypes
import io
import platform
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from staylake.llm.arrays import lengths_to_offsets, runs
from staylake.sources.folders import new_scratch_path, write_file

# An operator's intermediate arrays use about 20 times as much memory as its input text.
BLOCK_BYTES = 4 << 20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# A batch's columns in schema order, as Arrow arrays, NumPy arrays or lists.
Columns = Sequence[pa.Array | np.ndarray | list]
Batches = Iterable[pa.RecordBatch]


@cache
def _distribute_package(context: SparkContext) -> None:
    """Make this package importable on the executors, once per application."""
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    spark = SparkSession.active()
    archive_path = f"{new_scratch_path(spark)}.zip"
    write_file(spark, archive_path, buffer.getvalue())
    context.addPyFile(archive_path)


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(data_type)
            if isinstance(column, pa.Array)
            else pa.array(column, data_type)
        )
        for column, data_type in zip(columns, schema.types, strict=True)
    ]
    return pa.record_batch(arrays, schema=schema)


def _release_memory() -> None:
    """Return freed memory to the OS so that reused workers do not stay at their peak usage."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def map_batches(
    df: DataFrame,
    func: Callable[[Batches], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Map each partition's batches to any number of output batches with the given schema.

    Spark and Python both hold several off-heap copies of each batch, so the session's Arrow batch
    size limit is set to ``BLOCK_BYTES`` unless it is already configured.
    """
    spark = df.sparkSession
    _distribute_package(spark.sparkContext)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, BLOCK_BYTES)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        yield from (
            _to_record_batch(columns, arrow_schema) for columns in func(batches)
        )
        _release_memory()

    return df.mapInArrow(process_partition, schema)


def blocks(batches: Batches, column: str | int = "text") -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into blocks with about ``BLOCK_BYTES`` in ``column``."""
    for batch in batches:
        lengths = pc.binary_length(batch.column(column)).fill_null(0).to_numpy()
        for start, count in zip(*runs(lengths_to_offsets(lengths)[:-1] // BLOCK_BYTES)):
            yield batch.slice(start, count)


def annotate(
    df: DataFrame,
    input_col: str,
    func: Callable[[pa.Array], Columns],
    new_columns_ddl: str,
) -> DataFrame:
    """Add the columns that ``func`` computes from the text column ``input_col``.

    New columns replace existing columns of the same name. The remaining columns are passed through
    by position, so their names do not matter.
    """
    new_fields = StructType.fromDDL(new_columns_ddl).fields
    new_names = {field.name for field in new_fields}
    df = df.withColumn(input_col, df[input_col].cast("string"))
    column_names = [name.lower() for name in df.columns]
    passthrough_indices = [
        i for i, name in enumerate(column_names) if name not in new_names
    ]
    text_idx = column_names.index(input_col)

    def append_columns(batches: Batches) -> Iterator[Columns]:
        for block in blocks(batches, text_idx):
            yield [
                *map(block.column, passthrough_indices),
                *func(block.column(text_idx).fill_null("")),
            ]

    fields = [*(df.schema[i] for i in passthrough_indices), *new_fields]
    schema = StructType(
        [StructField(f"c{i}", field.dataType) for i, field in enumerate(fields)]
    )
    positional_df = df.toDF(*(f"c{i}" for i in range(len(column_names))))
    return map_batches(positional_df, append_columns, schema).toDF(
        *(field.name for field in fields)
    )

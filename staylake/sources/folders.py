"""File helpers, scratch space and commit logs for any Hadoop-compatible file system."""

import atexit
import json
import shutil
import tempfile
import uuid
from functools import cache

from pyspark.sql import DataFrame, SparkSession


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer has already committed an entry with the same number."""


def _locate(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, in the form Spark reports for input files."""
    file_system, path = _locate(spark, location)
    return file_system.makeQualified(path).toString()


def get_total_bytes(spark: SparkSession, location: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    file_system, path = _locate(spark, location)
    return file_system.getContentSummary(path).getLength()


def create_new_folder(spark: SparkSession, location: str) -> str:
    """Create a folder and return its fully qualified path. Fails if it already exists."""
    file_system, path = _locate(spark, location)
    if file_system.exists(path):
        raise FileExistsError(f"{location} exists already.")
    file_system.mkdirs(path)
    return file_system.makeQualified(path).toString()


def write_file(spark: SparkSession, location: str, content: bytes) -> None:
    """Write a small file. Fails if it already exists."""
    file_system, path = _locate(spark, location)
    stream = file_system.create(path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


@cache
def _temporary_folder() -> str:
    folder = tempfile.mkdtemp(prefix="staylake-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def new_scratch_path(spark: SparkSession) -> str:
    """A new folder name under ``spark.checkpoint.dir``, which all executors can reach.

    Only a session on a single machine may leave that unset; it gets a temporary folder.
    """
    sc = spark.sparkContext
    scratch_root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not scratch_root:
        if not sc.master.startswith("local"):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        scratch_root = _temporary_folder()
    return f"{scratch_root.rstrip('/')}/staylake-{uuid.uuid4().hex}"


def stored(rows: DataFrame) -> DataFrame:
    """Materialise a DataFrame in a new scratch folder that outlives the job, and read it back."""
    location = new_scratch_path(rows.sparkSession)
    rows.write.parquet(location)
    return rows.sparkSession.read.schema(rows.schema).parquet(location)


class Scratch:
    """Context manager for a folder of intermediate job results that is deleted on exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_scratch_path(spark)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info) -> None:
        file_system, folder = _locate(self._spark, self._folder)
        file_system.delete(folder, True)

    def new_folder(self) -> str:
        """Return a unique path inside this job's scratch folder."""
        return f"{self._folder}/{uuid.uuid4().hex}"

    def keep(self, rows: DataFrame, *partition_by: str) -> DataFrame:
        """Materialise a DataFrame as Parquet and read it back.

        This truncates its lineage, survives executor loss, and gives Spark accurate size
        statistics, so it is broadcast if and only if it is small.
        """
        location = self.new_folder()
        rows.write.partitionBy(*partition_by).parquet(location)
        return self._spark.read.schema(rows.schema).parquet(location)


class CommitLog:
    """A folder of sequentially numbered, immutable JSON entries, each written atomically."""

    def __init__(self, spark: SparkSession, folder: str):
        self._file_system, self._folder = _locate(spark, folder)

    def last_number(self) -> int:
        """Return the latest entry number, or 0. Numbers are contiguous, allowing binary search."""
        low, high = 0, 1
        while self._file_system.exists(self._entry(high)):
            low, high = high, 2 * high
        while high - low > 1:
            mid = (low + high) // 2
            entry_exists = self._file_system.exists(self._entry(mid))
            low, high = (mid, high) if entry_exists else (low, mid)
        return low

    def read(self, number: int) -> dict:
        """Read the entry with the given number."""
        stream = self._file_system.open(self._entry(number))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write(self, number: int, entry: dict) -> None:
        """Commit an entry by renaming a temporary file. Fails if the number already exists."""
        temp_path = self._folder.suffix(f"/{uuid.uuid4().hex}.draft")
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(json.dumps(entry).encode())
        finally:
            stream.close()
        target = self._entry(number)
        if self._file_system.exists(target) or not self._file_system.rename(
            temp_path, target
        ):
            raise ConcurrentWriteError(
                f"{target.toString()} was written by someone else."
            )

    def _entry(self, number: int):
        return self._folder.suffix(f"/{number:010d}.json")

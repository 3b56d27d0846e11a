"""Versioned Parquet tables with atomic commits.

Overwriting a Parquet folder deletes it first, so a job that fails midway destroys the table. Here
each write goes to a new folder that becomes visible only once a small manifest references it.
Readers see either the old or the new version, and a merge reuses existing folders without copying.
"""

import uuid
from collections.abc import Iterable
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from staylake.functions.sql import listed
from staylake.operators.frames import union_all
from staylake.operators.sieve import Sieve
from staylake.sources.folders import CommitLog, get_total_bytes

LOADED_AT = "_loaded_at"


def with_load_time(rows: DataFrame) -> DataFrame:
    """Add ``_loaded_at`` with the current timestamp, unless the column already exists."""
    return (
        rows
        if LOADED_AT in rows.columns
        else rows.withColumn(LOADED_AT, F.current_timestamp())
    )


@dataclass(frozen=True)
class Files:
    """Parquet data sharing one schema, at ``paths`` under a table's ``data`` folder, oldest first.

    If ``key`` is set, each key is read from only one path: the one with the highest values in the
    ``order`` columns, with ties going to the newest path.
    """

    schema: StructType
    paths: tuple[str, ...]
    key: tuple[str, ...] = ()
    order: tuple[str, ...] = ()

    def at(self, paths: Iterable[str]) -> "Files":
        """Return a copy with the given paths."""
        return replace(self, paths=tuple(paths))

    def plus(self, other: "Files") -> "Files":
        """Return a copy with ``other`` appended. Its schema, key and order must match."""
        if other._kind() != self._kind():
            raise ValueError(
                f"Rows of {other._kind()} do not fit a table of {self._kind()}; rebuild the table."
            )
        return self.at(self.paths + other.paths)

    def _kind(self) -> str:
        return (
            f"{self.schema.simpleString()} keyed by ({listed(self.key + self.order)})"
        )


@dataclass(frozen=True)
class Version:
    """A committed table snapshot. Version 0 has no files and means the table was never written.

    ``notes`` holds job progress metadata. It is committed atomically with the files and carried
    forward to later versions, so a restarted job knows what the table already contains.
    """

    number: int = 0
    files: Files | None = None
    notes: dict = field(default_factory=dict)


class Table:
    """A versioned Parquet table that supports a single writer and concurrent readers."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location
        self._manifests = CommitLog(spark, f"{location}/versions")

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self._manifests.last_number() > 0

    def version(self, number: int | None = None) -> Version:
        """Return the given version, defaulting to the current one."""
        number = self._manifests.last_number() if number is None else number
        if number == 0:
            return Version()
        manifest = self._manifests.read(number)
        field_values = (
            tuple(manifest.get(name, ())) for name in ("files", "key", "order")
        )
        files = Files(StructType.fromJson(manifest["schema"]), *field_values)
        return Version(number, files, manifest["notes"])

    def note(self, name: str, default=None):
        """Return a metadata value from the current version's ``notes``."""
        return self.version().notes.get(name, default)

    def read(self, files: Files | None = None) -> DataFrame:
        """Read the current version or the given files, without the load timestamp."""
        return self.scan(files).drop(LOADED_AT)

    def scan(self, files: Files | None = None) -> DataFrame:
        """Read the current version or the given files, including the load timestamp."""
        files = files or self.version().files
        if files is None:
            raise FileNotFoundError(f"No table has been published at {self.location}.")
        reader = self.spark.read.schema(files.schema)
        locations = [f"{self.location}/data/{path}" for path in files.paths]
        if not files.key or len(locations) < 2:
            return reader.parquet(*locations)
        folder_dfs = [reader.parquet(location) for location in locations]
        changed_bytes = sum(map(self.bytes_in, files.paths[1:]))
        if changed_bytes <= self.spark._jconf.autoBroadcastJoinThreshold():
            return _merge_on_read(folder_dfs, files)
        # The changes are too large to broadcast, so join only rows whose key may be duplicated.
        df = reader.parquet(*locations)
        duplicate_filter = Sieve.of_repeated(df, files.key)
        candidate_dfs = [
            duplicate_filter.candidates(folder_df) for folder_df in folder_dfs
        ]
        return duplicate_filter.others(df).unionByName(
            _merge_on_read(candidate_dfs, files)
        )

    def bytes_in(self, path: str) -> int:
        """Return the size in bytes of one of the table's data folders."""
        return get_total_bytes(self.spark, f"{self.location}/data/{path}")

    def write(self, rows: DataFrame) -> Files:
        """Write rows to a new data folder, invisible to readers until committed."""
        folder = uuid.uuid4().hex
        timestamped_df = with_load_time(rows)
        timestamped_df.write.parquet(f"{self.location}/data/{folder}")
        return Files(timestamped_df.schema, (folder,))

    def publish(self, files: Files, base: Version, **notes) -> Version:
        """Commit ``files`` as the next version. Fails if ``base`` is not the current version."""
        version = Version(base.number + 1, files, base.notes | notes)
        manifest = {
            "schema": files.schema.jsonValue(),
            "files": files.paths,
            "key": files.key,
            "order": files.order,
            "notes": version.notes,
        }
        self._manifests.write(version.number, manifest)
        return version

    def replace(self, rows: DataFrame, **notes) -> DataFrame:
        """Atomically overwrite the table with ``rows`` and read it back."""
        base = self.version()
        return self.read(self.publish(self.write(rows), base, **notes).files)


def _merge_on_read(folder_dfs: list[DataFrame], files: Files) -> DataFrame:
    """Return the current rows per key. The base (oldest and largest) is only filtered by key."""
    base_df, *change_dfs = (
        df.withColumn("_folder", F.lit(i)) for i, df in enumerate(folder_dfs)
    )
    changes_df = union_all(change_dfs)
    join_keys = list(files.key)
    upserts_df = (
        changes_df.unionByName(base_df.join(changes_df, join_keys, "left_semi"))
        if files.order
        else changes_df
    )
    if files.order or len(change_dfs) > 1:
        order_by = listed(
            f"{name} DESC NULLS LAST" for name in (*files.order, "_folder")
        )
        rank_expr = f"rank() OVER (PARTITION BY {listed(join_keys)} ORDER BY {order_by}) AS _rank"
        upserts_df = (
            upserts_df.selectExpr("*", rank_expr).filter("_rank = 1").drop("_rank")
        )
    return (
        base_df.join(changes_df, join_keys, "left_anti")
        .unionByName(upserts_df)
        .select(files.schema.names)
    )

"""Read raw tables and change feeds using their declared all-string schemas.

Each is stored in a source folder as a Parquet file or folder named ``<table>.parquet``.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from staylake.operators.frames import create_small_df, union_all
from staylake.schemas import Entity

# Maximum micro-batch size for a stream that is catching up on a backlog.
MAX_BATCH_BYTES = 64 << 30
# With the default maxFileAge, a stream skips files a week older than the newest one it has read.
UNLIMITED_FILE_AGE = "36500d"


def table_location(source: str, name: str) -> str:
    """Return the path of a table in a source folder."""
    return f"{source}/{name}.parquet"


def read_raw(spark: SparkSession, source: str, entity: Entity) -> DataFrame:
    """Read an entity's append-only raw table."""
    return spark.read.schema(entity.raw_schema).parquet(
        table_location(source, entity.raw_table)
    )


def read_feed(spark: SparkSession, source: str, entity: Entity) -> DataFrame:
    """Read the full change feed for listings or hosts, using the raw schema."""
    return spark.read.schema(entity.raw_schema).parquet(
        table_location(source, entity.feed_table)
    )


def read_archive(spark: SparkSession, source: str, entity: Entity) -> DataFrame:
    """Read the archived records that predate the raw table, using the raw schema."""
    location = table_location(source, f"{entity.name.removesuffix('s')}_archive")
    return spark.read.schema(entity.raw_schema).parquet(location)


def list_files(spark: SparkSession, location: str) -> DataFrame:
    """List each file's ``path``, ``modificationTime`` and ``length`` without reading its data."""
    files_df = spark.read.format("binaryFile").load(location)
    return files_df.select("path", "modificationTime", "length")


@dataclass(frozen=True)
class RawReader:
    """Reads an entity's raw rows from a source folder, with an optional arrival cutoff date."""

    spark: SparkSession
    source: str | None
    until: date | None = None

    def __call__(self, entity: Entity) -> DataFrame:
        return arrived_before(read_raw(self.spark, self.source, entity), self.until)

    def listing(self, entities: Iterable[Entity]) -> DataFrame:
        """List the files currently in the source folder for each ``entity``."""
        if self.source is None:
            return create_small_df(self.spark, [], "entity string, path string")
        return union_all(
            list_files(
                self.spark, table_location(self.source, entity.raw_table)
            ).selectExpr(f"'{entity.name}' AS entity", "*")
            for entity in entities
        )

    def position(self) -> dict:
        """Return the position that, with ``listing``, records job progress after a full read."""
        return {"until": self.until and self.until.isoformat()}

    def extends(self, position: dict) -> bool:
        """Return whether this reader's cutoff is at or after the cutoff in ``position``."""
        prev_cutoff = position["until"]
        return (
            self.until is None
            or prev_cutoff is not None
            and prev_cutoff <= self.until.isoformat()
        )

    def since(
        self, entity: Entity, position: dict, new_files: Sequence[str]
    ) -> DataFrame | None:
        """Return the rows not yet processed as of ``position``, or None if there cannot be any."""
        prev_cutoff = position["until"]
        dfs = [
            arrived_before(df, prev_cutoff)
            for df in self._added(entity, position, new_files)
        ]
        if prev_cutoff not in (None, self.position()["until"]):
            dfs.append(
                self(entity).filter(f"arrived_at >= {timestamp_literal(prev_cutoff)}")
            )
        return arrived_before(union_all(dfs), self.until) if dfs else None

    def _added(
        self, entity: Entity, position: dict, new_files: Sequence[str]
    ) -> list[DataFrame]:
        """Read the rows written since ``position``, regardless of their ``arrived_at``."""
        reader = self.spark.read.schema(entity.raw_schema)
        return (
            [reader.option("basePath", self.source).parquet(*new_files)]
            if new_files
            else []
        )


def timestamp_literal(value: date | str) -> str:
    """Build a SQL literal for filtering on ``arrived_at``, independent of the session time zone."""
    return f"TIMESTAMP_NTZ '{value}'"


def arrived_before(df: DataFrame, until: date | str | None) -> DataFrame:
    """Return the rows that arrived before the start of day ``until``, or all rows if it is None."""
    return (
        df if until is None else df.filter(f"arrived_at < {timestamp_literal(until)}")
    )


def arrived_between(df: DataFrame, since: date | None, until: date | None) -> DataFrame:
    """Return the rows that arrived in ``[since, until)``. None leaves that end unbounded."""
    filtered_df = arrived_before(df, until)
    return (
        filtered_df
        if since is None
        else filtered_df.filter(f"arrived_at >= {timestamp_literal(since)}")
    )

"""The append-only Bronze layer, with exactly-once ingestion of landing files."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from staylake.ingest.landing import (
    deduplicate_files,
    summarize_file_outcomes,
    get_valid_rows,
    get_rejected_rows,
    split_records,
)
from staylake.operators.frames import create_small_df
from staylake.operators.merge import compact_files
from staylake.schemas import ENTITIES, Entity
from staylake.session import run_concurrently
from staylake.sources.folders import CommitLog, Scratch
from staylake.sources.raw import RawReader, arrived_before
from staylake.sources.warehouse import Warehouse

_REJECTED_TABLE = "rejected_records"
_REJECTED_SCHEMA = (
    "path string, entity string, record_no int, reason string, record string"
)


class Bronze:
    """Manages a warehouse's four raw tables, rejected records and file log.

    Each load gets a new ID and appends to ``bronze/<table>/ingestion_date=<day>/load=<n>``.
    It becomes visible atomically across all tables when committed to the file log. Readers filter
    out data written by aborted loads, so no rollback is needed.
    """

    def __init__(self, warehouse: Warehouse):
        self._spark = warehouse.spark
        self._root = f"{warehouse.root}/bronze"
        self._log = warehouse.table("file_log", "bronze")

    def load(self, files_df: DataFrame, by_name: bool = False) -> None:
        """Load the files whose paths are not yet in the file log.

        ``by_name`` also accepts files with reordered or extra columns, and retries every path that
        has not loaded successfully. The log stores the latest outcome for each path.
        """
        log_version = self._log.version()
        log_df = log_version.files and self._log.read(log_version.files)
        if log_df:
            files_df = files_df.join(
                log_df.filter("status = 'loaded'") if by_name else log_df,
                "path",
                "anti",
            )
        with Scratch(self._spark) as scratch:
            records_df = split_records(
                deduplicate_files(files_df, scratch.keep), by_name
            )
            if log_df and by_name:
                records_df = records_df.join(log_df, ["path", "status"], "anti")
            records_df = scratch.keep(records_df, "entity")
            if log_df and records_df.isEmpty():
                return
            load_id = self._take_load_number()
            new_log_files, *_ = run_concurrently(
                self._spark,
                partial(self._log.write, summarize_file_outcomes(records_df)),
                partial(self._append_rejected, records_df, load_id),
                *(
                    partial(self._append_entity, entity, records_df, load_id)
                    for entity in ENTITIES
                ),
            )
        newly_aborted_ids = range(log_version.notes.get("last_load", 0) + 1, load_id)
        aborted_ids = [*log_version.notes.get("stopped_loads", []), *newly_aborted_ids]
        log_files = replace(new_log_files, key=("path",))
        log_files = (
            compact_files(self._log, log_version.files.plus(log_files))
            if log_version.files
            else log_files
        )
        self._log.publish(
            log_files, log_version, last_load=load_id, stopped_loads=aborted_ids
        )

    def read(self, entity: Entity, load_ids: range | None = None) -> DataFrame:
        """Read an entity's raw columns and ``source_path``, optionally filtered to ``load_ids``."""
        df = self._read(
            entity.raw_table, f"source_path string, {entity.raw_schema.toDDL()}"
        )
        if load_ids is not None:
            df = df.filter(f"load >= {load_ids.start} AND load < {load_ids.stop}")
        return df.drop("load")

    def reader(self, source: str | None = None, until: date | None = None) -> RawReader:
        """Return a reader over the loads committed so far, plus the raw tables in ``source`` if given."""
        last_load = self._log.note("last_load", 0)
        return _BronzeReader(
            self._spark, source, until, bronze=self, last_load=last_load
        )

    def rejected_records(self) -> DataFrame:
        """Return the raw text and reason for records rejected in each file's latest load attempt."""
        rejected_df = self._read(_REJECTED_TABLE, _REJECTED_SCHEMA).drop("load")
        if not self._log.exists():
            return rejected_df
        resolved_df = self.file_log().filter("status != 'bad_header'")
        resolved_df = resolved_df.selectExpr("path", "'bad_header' AS reason")
        return rejected_df.join(resolved_df, ["path", "reason"], "left_anti").select(
            rejected_df.columns
        )

    def file_log(self) -> DataFrame:
        """Return one row per processed file, with its status, header and record counts."""
        return self._log.read()

    def _take_load_number(self) -> int:
        started_loads = CommitLog(self._spark, f"{self._root}/started_loads")
        load_id = started_loads.last_number() + 1
        started_loads.write(load_id, {})
        return load_id

    def _append_entity(
        self, entity: Entity, records_df: DataFrame, load_id: int
    ) -> None:
        # Rebalance to avoid small files in each date partition while still splitting skewed dates.
        valid_df = get_valid_rows(records_df, entity).hint(
            "rebalance", "ingestion_date"
        )
        writer = valid_df.withColumn("load", F.lit(load_id)).write.partitionBy(
            "ingestion_date", "load"
        )
        writer.parquet(f"{self._root}/{entity.raw_table}", mode="append")

    def _append_rejected(self, records_df: DataFrame, load_id: int) -> None:
        rejected_df = get_rejected_rows(records_df).hint("rebalance")
        writer = rejected_df.withColumn("load", F.lit(load_id)).write.partitionBy(
            "load"
        )
        writer.parquet(f"{self._root}/{_REJECTED_TABLE}", mode="append")

    def _read(self, table: str, schema_ddl: str) -> DataFrame:
        metadata = self._log.version().notes
        schema_ddl = f"{schema_ddl}, load int"
        if "last_load" not in metadata:
            return create_small_df(self._spark, [], schema_ddl)
        load_col = F.col("load")
        return (
            self._spark.read.schema(schema_ddl)
            .parquet(f"{self._root}/{table}")
            .filter(
                (load_col <= metadata["last_load"])
                & ~load_col.isin(metadata["stopped_loads"])
            )
            .selectExpr(*StructType.fromDDL(schema_ddl).names)
        )


@dataclass(frozen=True, kw_only=True)
class _BronzeReader(RawReader):
    """Unions a source folder's rows with the Bronze loads up to and including ``last_load``."""

    bronze: Bronze
    last_load: int

    def __call__(self, entity: Entity) -> DataFrame:
        if self.source is None:
            return self._loaded_after(entity, 0)
        source_df = super().__call__(entity)
        return (
            source_df.unionByName(self._loaded_after(entity, 0))
            if self.last_load
            else source_df
        )

    def position(self) -> dict:
        return super().position() | {"load": self.last_load}

    def _added(
        self, entity: Entity, position: dict, new_files: Sequence[str]
    ) -> list[DataFrame]:
        source_dfs = super()._added(entity, position, new_files)
        load_id = position.get("load", 0)
        return (
            source_dfs
            if load_id == self.last_load
            else [*source_dfs, self._loaded_after(entity, load_id)]
        )

    def _loaded_after(self, entity: Entity, load_id: int) -> DataFrame:
        df = self.bronze.read(entity, range(load_id + 1, self.last_load + 1))
        return arrived_before(df.drop("source_path"), self.until)

"""Keyed streaming state, indexed so that a batch reads only the files that contain its keys.

IDs that differ only in their last characters form a *block*, and a small data-skipping index maps
blocks to files. With sequential IDs, the index is a thousandth the size of the state and a batch of
recent IDs touches few files. With fully random IDs, the index is as long as the key column.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.operators.joins import semi_join
from staylake.operators.merge import plan_compaction
from staylake.operators.sieve import Sieve
from staylake.sources.table import Files, Table
from staylake.streaming.sinks import is_batch_applied, state_table

_INDEX_SCHEMA = "block string, file string"
_FILE_PATH_EXPR = "substring_index(_metadata.file_path, '/data/', -1)"
_CHARACTERS_WITHIN_BLOCK = 3


class KeyedState:
    """Keyed state for the job that writes a table. Each batch appends to it exactly once."""

    def __init__(self, table: Table, name: str, key: str):
        self._table = state_table(table, name)
        self._key = key
        self._block = (
            f"left({key}, length({key}) - {_CHARACTERS_WITHIN_BLOCK}) AS block"
        )

    def add(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Idempotently append a batch's rows to the state and return them as stored."""
        table = self._table
        if not is_batch_applied(table, batch_id):
            base_version = table.version()
            files = self._write(
                df.selectExpr("*", self._block).hint("rebalance", "block")
            )
            files = (
                self._compacted(base_version.files).plus(files)
                if base_version.files
                else files
            )
            table.publish(files, base_version, batch_id=batch_id)
        files = table.version().files
        return table.scan(files.at(files.paths[-1:]))

    def earlier(self) -> DataFrame:
        """Return rows from previous batches that share a key with the most recently added batch."""
        files = self._table.version().files
        *previous_paths, latest_path = files.paths
        candidate_paths = []
        if previous_paths:
            matches_df = self._index(*previous_paths).join(
                self._index(latest_path), "block", "left_semi"
            )
            candidate_paths = [
                path for (path,) in matches_df.select("file").distinct().collect()
            ]
        if not candidate_paths:
            return self._table.scan(files.at([])).filter("false")
        existing_df, batch_df = (
            self._table.scan(files.at(paths))
            for paths in (candidate_paths, [latest_path])
        )
        keys_df = (
            batch_df.select(self._key).filter(f"{self._key} IS NOT NULL").distinct()
        )
        return semi_join(
            Sieve(keys_df, self._key).candidates(existing_df), keys_df, self._key
        )

    def _compacted(self, files: Files) -> Files:
        retained_files, files_to_compact = plan_compaction(self._table, files)
        if not files_to_compact.paths:
            return files
        df = self._table.scan(files_to_compact)
        repartitioned_df = df.repartitionByRange(self._key, F.xxhash64(*df.columns))
        return retained_files.plus(self._write(repartitioned_df))

    def _write(self, df: DataFrame) -> Files:
        files = self._table.write(df.drop("block"))
        index_df = (
            self._table.scan(files)
            .selectExpr(self._block, f"{_FILE_PATH_EXPR} AS file")
            .distinct()
        )
        index_df.write.parquet(self._index_of(*files.paths))
        return files

    def _index(self, *folders: str) -> DataFrame:
        return self._table.spark.read.schema(_INDEX_SCHEMA).parquet(
            *map(self._index_of, folders)
        )

    def _index_of(self, folder: str) -> str:
        return f"{self._table.location}/index/{folder}"

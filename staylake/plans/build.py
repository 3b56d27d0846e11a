"""Materializing models in a warehouse and reading them back."""

from collections.abc import Iterable
from datetime import date
from enum import Enum

from pyspark.sql import DataFrame

from staylake.functions.measures import sum_amounts
from staylake.functions.sql import literal, aliased_columns
from staylake.history.versions import HISTORY_CONFIGS, HistoryConfig, take_snapshot
from staylake.models.catalog import (
    MODEL_STEPS,
    MODELS,
    RAW_TABLES,
    MATERIALIZED_MODELS,
    ModelCatalog,
    get_step_models,
)
from staylake.operators.frames import create_small_df, union_all
from staylake.operators.latest import latest
from staylake.operators.merge import require_unique
from staylake.plans.arrivals import find_incremental_inputs
from staylake.plans.catch_up import catch_up_bookings, catch_up_listings
from staylake.plans.incremental import merge_arrived_bookings, merge_arrived_listings
from staylake.schemas import AMOUNT
from staylake.session import map_concurrently
from staylake.sources.raw import RawReader
from staylake.sources.table import Table
from staylake.sources.warehouse import Warehouse, register_view

REVENUE_COLUMN = "total_revenue_usd"


class Load(Enum):
    """How the intermediate tables are loaded. Marts are always overwritten."""

    FULL = "full"
    """Overwrite without deduplicating, so duplicate records are double-counted."""
    DEDUPLICATED = "deduplicated"
    """Overwrite from the latest record per key, which staging materializes for this purpose."""
    INCREMENTAL = "incremental"
    """Merge the rows beyond the stored high-water mark."""
    CATCH_UP = "catch-up"
    """Merge all rows received since the last run, including late-arriving data."""


class LoadModeChangeError(ValueError):
    """Raised when a table's load mode is changed without a full refresh."""


# Maps each intermediate table to its (high-water mark, catch-up) merge functions.
_MERGE_FUNCTIONS = {
    "int_bookings_enriched": (merge_arrived_bookings, catch_up_bookings),
    "int_listings_with_metrics": (merge_arrived_listings, catch_up_listings),
}
_MERGE_MODES = (Load.INCREMENTAL, Load.CATCH_UP)


def get_load_mode(table: Table) -> Load | None:
    """Return an intermediate table's load mode, or ``FULL`` if another job overwrote it."""
    version = table.version()
    if version.files is None:
        return None
    stored_mode = Load(version.notes.get("load", Load.FULL))
    return (
        stored_mode
        if (stored_mode in _MERGE_MODES) == bool(version.files.key)
        else Load.FULL
    )


class Build:
    """Builds and reads warehouse tables by name. Staging defaults to views over the raw tables.

    ``full_refresh`` rebuilds the intermediate tables and is the only way to change the load mode.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        reader: RawReader,
        load: Load = Load.FULL,
        full_refresh: bool = False,
    ):
        self.warehouse = warehouse
        self._read_raw = reader
        self._load = load
        self._full_refresh = full_refresh
        self._unstored = ModelCatalog(reader)

    def __getitem__(self, name: str) -> DataFrame:
        if name in RAW_TABLES or self._is_view(name):
            return self._unstored[name]
        return self.warehouse.table(name).read()

    def compute(self, name: str) -> DataFrame:
        """Compute a model in full from its current inputs without materializing it."""
        model = MODELS[name]
        return model.build(*(self[source] for source in model.inputs))

    def store(self, name: str, **metadata) -> None:
        """Refresh one model from its inputs. Staging models are also registered as SQL views."""
        model = MODELS[name]
        table = self.warehouse.table(name)
        if self._is_view(name):
            register_view(name, self[name])
        elif model.step == "staging":
            register_view(
                name, table.replace(latest(self.compute(name), model.key), **metadata)
            )
        elif name in _MERGE_FUNCTIONS:
            self._load_intermediate(name, table, metadata | {"load": self._load.value})
        else:
            table.replace(self.compute(name), **metadata)

    def store_all(self, names: Iterable[str] = MODELS) -> None:
        """Refresh the named models in step order, running each step's models concurrently."""
        selected = set(names)
        for step in MODEL_STEPS:
            map_concurrently(
                self.warehouse.spark,
                self.store,
                selected.intersection(get_step_models(step)),
            )

    def take_snapshots(self, run_time: date) -> None:
        """Update the listing and host history tables from the current raw data."""

        def update_snapshot(config: HistoryConfig) -> None:
            table = self.warehouse.table(config.snapshot_table)
            name = config.entity.raw_table
            inputs = find_incremental_inputs(table, self._read_raw, [name])
            new_df = inputs.new.get(name, inputs.whole[name].filter("false"))
            take_snapshot(
                table, new_df, config, run_time, only_new=True, position=inputs.position
            )

        map_concurrently(self.warehouse.spark, update_snapshot, HISTORY_CONFIGS)

    def verify_keys(self) -> None:
        """Raise if any intermediate table or mart has duplicate keys."""

        def verify(name: str) -> None:
            require_unique(self[name], MODELS[name].key, name)

        map_concurrently(self.warehouse.spark, verify, MATERIALIZED_MODELS)

    def measure(self, names: Iterable[str]) -> DataFrame:
        """Return each table's ``row_count``, and its ``revenue_usd`` if it has a revenue column."""
        names = list(names)
        # Add a zero-count placeholder row per table so that empty tables appear in the result.
        placeholders_df = create_small_df(
            self.warehouse.spark,
            [(name, 0, None) for name in names],
            f"table_name string, counted int, revenue {AMOUNT}",
        )

        def select_metrics(name: str) -> DataFrame:
            df = self[name]
            revenue = REVENUE_COLUMN if REVENUE_COLUMN in df.columns else "NULL"
            return df.select(
                aliased_columns(table_name=literal(name), counted="1", revenue=revenue)
            )

        return (
            union_all([placeholders_df, *map(select_metrics, names)])
            .groupBy("table_name")
            .agg(
                *aliased_columns(
                    row_count="sum(counted)", revenue_usd=sum_amounts("revenue")
                )
            )
        )

    def expose(self, names: Iterable[str]) -> None:
        """Register tables as views for ``spark.sql``, skipping any not yet materialized."""
        for name in names:
            if name in RAW_TABLES:
                self[name].createOrReplaceTempView(name)
            elif self._is_view(name):
                register_view(name, self[name])
            elif (table := self.warehouse.table(name)).exists():
                register_view(name, table.scan())

    def _load_intermediate(self, name: str, table: Table, metadata: dict) -> None:
        previous_mode = None if self._full_refresh else get_load_mode(table)
        if previous_mode not in (None, self._load):
            raise LoadModeChangeError(
                f"{name} was built by the load '{previous_mode.value}'; changing that to "
                f"'{self._load.value}' takes a full refresh."
            )
        if self._load not in _MERGE_MODES:
            table.replace(self.compute(name), **metadata)
            return
        inputs = find_incremental_inputs(
            table, self._read_raw, MODELS[name].inputs, afresh=previous_mode is None
        )
        if inputs.new:
            incremental_merge, catch_up_merge = _MERGE_FUNCTIONS[name]
            merge = catch_up_merge if self._load is Load.CATCH_UP else incremental_merge
            mode = "full" if inputs.afresh else "merge"
            merge(table, inputs, position=inputs.position, load_mode=mode, **metadata)

    def _is_view(self, name: str) -> bool:
        return (
            name in get_step_models("staging") and self._load is not Load.DEDUPLICATED
        )

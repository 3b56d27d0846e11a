"""Warehouse storage layout for the Bronze, Silver and Gold layers and their reports."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from staylake.sources.folders import new_scratch_path
from staylake.sources.table import LOADED_AT, Table, with_load_time

logger = logging.getLogger(__name__)

_LAYER_BY_PREFIX = {"raw": "bronze", "mart": "gold"}


def get_layer(table_name: str) -> str:
    """Return a table's layer: Bronze for raw tables, Gold for marts and Silver otherwise."""
    return _LAYER_BY_PREFIX.get(table_name.partition("_")[0], "silver")


def register_view(name: str, df: DataFrame) -> DataFrame:
    """Register a temp view with the load timestamp, and return the DataFrame without it."""
    view_df = with_load_time(df)
    view_df.createOrReplaceTempView(name)
    return view_df.drop(LOADED_AT)


@dataclass(frozen=True)
class Warehouse:
    """A collection of named tables stored at ``<root>/<layer>/<name>``."""

    spark: SparkSession
    root: str

    @classmethod
    def fresh(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the session's shared scratch space."""
        root = new_scratch_path(spark)
        logger.info("Storing results in %s", root)
        return cls(spark, root)

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> "Warehouse":
        """Return the warehouse at ``root``, or a new one if no root is given."""
        return cls(spark, root) if root else cls.fresh(spark)

    def table(self, name: str, layer: str | None = None) -> Table:
        """Return a table, inferring its layer from the name if none is given."""
        return Table(self.spark, f"{self.root}/{layer or get_layer(name)}/{name}")

    def report(self, name: str) -> Table:
        """Return a report table, which holds run or check results rather than marketplace data."""
        return self.table(name, "reports")

    def model_folder(self, name: str) -> str:
        """Return the path where a fitted model is saved."""
        return f"{self.root}/fitted_models/{name}"


def store(
    name: str, df: DataFrame, *, warehouse: str | None = None, layer: str | None = None
) -> DataFrame:
    """Overwrite a table in the given warehouse (a new one by default) and read it back."""
    return Warehouse.at(df.sparkSession, warehouse).table(name, layer).replace(df)

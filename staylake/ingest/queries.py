"""Jobs that process a source folder's ``landing_files`` table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.ingest.bronze import Bronze
from staylake.ingest.landing import (
    build_header_catalog,
    read_entity,
    read_file_notifications,
)
from staylake.operators.frames import union_all
from staylake.schemas import ENTITIES, REVIEWS
from staylake.sources.warehouse import Warehouse

OUTAGE_DATE_RANGE = (date(2025, 1, 10), date(2025, 1, 12))


def _load(warehouse: Warehouse, source: str, by_name: bool) -> DataFrame:
    bronze = Bronze(warehouse)
    bronze.load(read_file_notifications(warehouse.spark, source), by_name)
    return bronze.file_log().drop("arrived_at", "header")


def ingest_landing_files(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Load new landing files into Bronze and return the load status of every file."""
    return _load(Warehouse.at(spark, warehouse), source, by_name=False)


def ingest_by_column_name(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Load landing files by column name, allowing reordered or extra columns."""
    return _load(Warehouse.at(spark, warehouse), source, by_name=True)


def ingest_missed_files(
    spark: SparkSession,
    source: str,
    outage: tuple[date, date] = OUTAGE_DATE_RANGE,
    warehouse: str | None = None,
) -> DataFrame:
    """Run a strict load that skips files arriving during ``outage``, then backfill by column name.

    Return each file's initial and final status, and the minimum ID loaded from it into Bronze.
    """
    bronze = Bronze(Warehouse.at(spark, warehouse))
    files_df = read_file_notifications(spark, source)
    bronze.load(files_df.filter(~F.to_date("arrived_at").between(*outage)))
    first_status_df = bronze.file_log().selectExpr("path", "status AS first_status")
    bronze.load(files_df, by_name=True)
    id_dfs = (
        bronze.read(entity).select("source_path", entity.key) for entity in ENTITIES
    )
    ids_by_path = union_all(df.toDF("path", "id") for df in id_dfs).groupBy("path")
    outcome_cols = ["first_status", "status", "rows_loaded", "rows_rejected"]
    return (
        bronze.file_log()
        .join(first_status_df, "path", "left")
        .join(ids_by_path.agg(F.min("id").alias("smallest_id")), "path", "left")
        .fillna("missed", "first_status")
        .select("path", "entity", *outcome_cols, "smallest_id")
    )


def read_review_files(spark: SparkSession, source: str) -> DataFrame:
    """Parse reviews from the landing files, preserving their free-text fields."""
    return read_entity(read_file_notifications(spark, source), REVIEWS).drop(
        "arrived_at"
    )


def catalog_landing_schemas(spark: SparkSession, source: str) -> DataFrame:
    """Catalog the landing file headers to detect schema drift before loading."""
    return build_header_catalog(read_file_notifications(spark, source))

"""Entry points for building individual models from the raw tables in a source folder."""

from pyspark.sql import DataFrame, SparkSession

from staylake.models.catalog import read_models
from staylake.operators.latest import latest_with_count
from staylake.sources.warehouse import register_view, store


def _register_model_view(spark: SparkSession, source: str, name: str) -> DataFrame:
    return register_view(name, read_models(spark, source)[name].drop("arrived_at"))


def _table(
    spark: SparkSession, source: str, warehouse: str | None, name: str
) -> DataFrame:
    return store(name, read_models(spark, source)[name], warehouse=warehouse)


def stg_listings(spark: SparkSession, source: str) -> DataFrame:
    """Register and return a view of listings with trimmed labels and typed numbers and dates."""
    return _register_model_view(spark, source, "stg_listings")


def stg_bookings(spark: SparkSession, source: str) -> DataFrame:
    """Register and return a view of typed bookings with lowercase status and payment method."""
    return _register_model_view(spark, source, "stg_bookings")


def stg_reviews(spark: SparkSession, source: str) -> DataFrame:
    """Register and return a view of typed reviews with the average of their four sub-ratings."""
    return _register_model_view(spark, source, "stg_reviews")


def stg_hosts(spark: SparkSession, source: str) -> DataFrame:
    """Register and return a view of typed hosts with cleaned contact details and boolean flags."""
    return _register_model_view(spark, source, "stg_hosts")


def latest_bookings(spark: SparkSession, source: str) -> DataFrame:
    """Return the latest record for each booking and the number of records received for it."""
    bookings = read_models(spark, source)["stg_bookings"]
    return latest_with_count(bookings, "booking_id").drop("arrived_at")


def int_bookings_enriched(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Run a full load of bookings with listing and host details into Silver."""
    return _table(spark, source, warehouse, "int_bookings_enriched")


def int_listings_with_metrics(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Run a full load of listings with booking and review metrics into Silver."""
    return _table(spark, source, warehouse, "int_listings_with_metrics")


def mart_listings(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Build the Gold table of revenue, ratings and occupancy per listing."""
    return _table(spark, source, warehouse, "mart_listings")


def mart_revenue(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Build the Gold table of bookings, revenue and cancellations by market and check-in month."""
    return _table(spark, source, warehouse, "mart_revenue")


def mart_host_performance(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Build the Gold table of booking metrics, review metrics and performance tier per host."""
    return _table(spark, source, warehouse, "mart_host_performance")

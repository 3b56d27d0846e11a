"""Run the declared data tests on a source directory's raw tables and their downstream models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.models.catalog import MODELS, read_models
from staylake.operators.frames import union_all
from staylake.quality import suite
from staylake.quality.checks import AcceptedValues, NotNull, Relationship, Unique
from staylake.quality.quarantine import quarantine_invalid_bookings
from staylake.quality.runner import count_nulls, find_failing_values, run_checks
from staylake.schemas import RATINGS
from staylake.sources.warehouse import Warehouse


def data_test_suite(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Run all declared tests and store their results as a report."""
    results_df = run_checks(suite.SUITE, read_models(spark, source)).as_frame(spark)
    report_df = Warehouse.at(spark, warehouse).report("data_tests").replace(results_df)
    return report_df.drop("table_rows", "error")


def check_not_null(spark: SparkSession, source: str) -> DataFrame:
    """Return the null count for each required column."""
    return count_nulls(suite.declared(NotNull), read_models(spark, source))


def check_unique(spark: SparkSession, source: str) -> DataFrame:
    """Return duplicate keys in the raw, staging and intermediate tables."""
    duplicates_df = find_failing_values(
        suite.declared(Unique), read_models(spark, source)
    )
    return duplicates_df.withColumnRenamed("value", "key_value")


def check_accepted_values(spark: SparkSession, source: str) -> DataFrame:
    """Return room types, booking statuses and ratings that are not among the accepted values."""
    invalid_df = find_failing_values(
        suite.declared(AcceptedValues), read_models(spark, source)
    )
    return invalid_df.withColumnRenamed("value", "bad_value")


def check_relationships(spark: SparkSession, source: str) -> DataFrame:
    """Return bookings and reviews that reference a nonexistent listing."""
    models = read_models(spark, source)
    return union_all(
        check.offending_rows(models).select(
            F.lit(check.table).alias("table_name"),
            F.col(*MODELS[check.table].key).alias("child_id"),
            check.column,
        )
        for check in suite.declared(Relationship)
    )


def check_no_orphan_bookings(spark: SparkSession, source: str) -> DataFrame:
    """Return bookings with no matching listing, along with their total price."""
    orphans_df = suite.NO_ORPHAN_BOOKINGS.offending_rows(read_models(spark, source))
    return orphans_df.select("booking_id", "listing_id", "total_price_usd")


def check_positive_revenue(spark: SparkSession, source: str) -> DataFrame:
    """Return non-cancelled bookings whose total price is not positive."""
    invalid_df = suite.POSITIVE_REVENUE.offending_rows(read_models(spark, source))
    return invalid_df.select("booking_id", "total_price_usd", "booking_status")


def check_checkout_after_checkin(spark: SparkSession, source: str) -> DataFrame:
    """Return bookings whose check-out date is on or before their check-in date."""
    invalid_df = suite.CHECKOUT_AFTER_CHECKIN.offending_rows(read_models(spark, source))
    return invalid_df.select("booking_id", "check_in", "check_out", "nights")


def check_valid_rating_range(spark: SparkSession, source: str) -> DataFrame:
    """Return reviews with a rating below 1 or above 5."""
    out_of_range_df = suite.VALID_RATING_RANGE.offending_rows(
        read_models(spark, source)
    )
    return out_of_range_df.select("review_id", "listing_id", *RATINGS)


def quarantine_bookings(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Split raw bookings into clean and quarantine tables; return rejected rows with reasons."""
    target = Warehouse.at(spark, warehouse)
    models = read_models(spark, source)
    quarantined_df = quarantine_invalid_bookings(
        target, models["raw_bookings"], models["stg_listings"]
    )
    return quarantined_df.select("booking_id", "listing_id", "arrived_at", "reasons")

"""Audits of the raw tables of a source folder and of the models built from them."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from staylake.audits import losses, profiles
from staylake.audits.differences import count_column_changes
from staylake.models.catalog import MODELS, get_step_models, read_models
from staylake.models.intermediate import listings_with_metrics
from staylake.models.staging import read_latest, read_staged
from staylake.operators.latest import latest
from staylake.plans.queries import FIRST_RUN, merge_listings_with_metrics
from staylake.schemas import BOOKINGS, REVIEWS
from staylake.sources.raw import RawReader


def audit_failed_conversions(spark: SparkSession, source: str) -> DataFrame:
    """Count the raw values that staging silently casts to null, per typed column."""
    return profiles.count_failed_conversions(RawReader(spark, source))


def approx_bronze_profile(spark: SparkSession, source: str) -> DataFrame:
    """Return null, blank and approximate distinct counts and the max length of each raw column."""
    return profiles.profile_columns(RawReader(spark, source))


def audit_delivery_volumes(spark: SparkSession, source: str) -> DataFrame:
    """Report daily row counts and delays per raw table, flagging outages and volume anomalies."""
    return profiles.profile_daily_volumes(RawReader(spark, source))


def audit_revenue_restatements(
    spark: SparkSession, source: str, since: date = FIRST_RUN
) -> DataFrame:
    """Count the revenue mart values that have changed since the given date, per column."""
    old_df, new_df = (
        read_models(spark, source, cutoff)["mart_revenue"] for cutoff in (since, None)
    )
    return count_column_changes(old_df, new_df, MODELS["mart_revenue"].key)


def audit_skipped_bookings(spark: SparkSession, source: str) -> DataFrame:
    """Find booking rows that a daily incremental run skips because of its high-water mark."""
    return losses.find_skipped_bookings(read_staged(spark, source, BOOKINGS))


def audit_stale_listing_metrics(
    spark: SparkSession, source: str, first_run: date = FIRST_RUN
) -> DataFrame:
    """Find listings whose incrementally merged metrics differ from those of a full refresh."""
    listings_df, bookings_df, reviews_df = read_models(spark, source).inputs_of(
        "int_listings_with_metrics"
    )
    full_refresh_df = listings_with_metrics(
        latest(listings_df, "listing_id"), bookings_df, reviews_df
    )
    return losses.find_drifted_listings(
        merge_listings_with_metrics(spark, source, first_run), full_refresh_df
    )


def audit_mart_totals(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile the totals of the three marts against staged and deduplicated bookings."""
    models = read_models(spark, source)
    required_columns = (
        models["stg_bookings"].drop("payment_method", "created_at").columns
    )
    models.keep("stg_bookings", *required_columns)
    marts = {name: models[name] for name in get_step_models("marts")}
    return losses.reconcile_totals(models["stg_bookings"], marts)


def audit_review_links(spark: SparkSession, source: str) -> DataFrame:
    """Find reviews that have no matching stay."""
    reviews_df = read_latest(spark, source, REVIEWS)
    bookings_df = read_latest(spark, source, BOOKINGS, losses.STAY_DETAIL_COLUMNS)
    return losses.find_unmatched_reviews(reviews_df, bookings_df)

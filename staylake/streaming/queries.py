"""Backfill each streaming job from a source directory in several batches, with a restart between.

Single-file tables are first split into multiple files. When called again with the same warehouse,
a job resumes from its checkpoint.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from staylake.history.versions import LISTING_HISTORY
from staylake.ingest.bronze import Bronze
from staylake.ingest.landing import NOTIFICATION_SCHEMA, NOTIFICATION_TABLE
from staylake.models.intermediate import ENRICHED_COLUMNS
from staylake.models.staging import read_latest, read_staged
from staylake.schemas import BOOKINGS, HOSTS, LISTINGS, REVIEWS, Entity
from staylake.session import map_concurrently
from staylake.sources.warehouse import Warehouse
from staylake.streaming import jobs
from staylake.streaming.arrivals import backfill

_BOOKING_SCHEMAS = {BOOKINGS.raw_table: BOOKINGS.raw_schema}
_REVIEW_SCHEMAS = {REVIEWS.raw_table: REVIEWS.raw_schema}

_backfill = partial(backfill, recut=True)


def _materialize_dimension(
    warehouse: Warehouse, source: str, entity: Entity
) -> DataFrame:
    """Materialize the latest row for each key to avoid recomputing it in every batch."""
    latest_df = read_latest(warehouse.spark, source, entity)
    return warehouse.table(f"current_{entity.name}").replace(latest_df)


def stream_auto_ingest(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Load landed files into Bronze as they arrive and return the loaded bookings."""
    target = Warehouse.at(spark, warehouse)
    job = partial(jobs.auto_ingest, warehouse=target)
    _backfill(target, source, {NOTIFICATION_TABLE: NOTIFICATION_SCHEMA}, job)
    return Bronze(target).read(BOOKINGS).drop("arrived_at")


def stream_merge_bookings(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Upsert incoming bookings, enriched with listing and host details."""
    target = Warehouse.at(spark, warehouse)
    table = target.table("live_bookings_enriched")
    listings_df, hosts_df = map_concurrently(
        spark, partial(_materialize_dimension, target, source), [LISTINGS, HOSTS]
    )
    job = partial(
        jobs.merge_bookings, table=table, listings=listings_df, hosts=hosts_df
    )
    _backfill(target, source, _BOOKING_SCHEMAS, job)
    return table.read().select(ENRICHED_COLUMNS)


def stream_listing_history(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Incrementally maintain listing history, including late-arriving records."""
    target = Warehouse.at(spark, warehouse)
    table = target.table("live_listing_history")
    job = partial(jobs.maintain_history, table=table, tracking=LISTING_HISTORY)
    _backfill(target, source, {LISTINGS.feed_table: LISTINGS.raw_schema}, job)
    return table.read()


def stream_revenue_mart(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Incrementally update the revenue mart, retracting the old values of corrected bookings."""
    target = Warehouse.at(spark, warehouse)
    table = target.table("live_revenue", "gold")
    listings_df = _materialize_dimension(target, source, LISTINGS)
    job = partial(jobs.maintain_revenue, table=table, listings=listings_df)
    _backfill(target, source, _BOOKING_SCHEMAS, job)
    return table.read()


def stream_stage_reviews(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Stage incoming reviews and append them to Silver, dropping duplicates."""
    target = Warehouse.at(spark, warehouse)
    table = target.table("live_reviews")
    _backfill(
        target, source, _REVIEW_SCHEMAS, partial(jobs.append_reviews, table=table)
    )
    return table.read()


def stream_booking_checks(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Count data quality violations in incoming bookings per day."""
    target = Warehouse.at(spark, warehouse)
    table = target.report("live_booking_checks")
    listing_ids_df = (
        read_staged(spark, source, LISTINGS).select("listing_id").distinct()
    )
    listings_df = target.table("listing_ids").replace(listing_ids_df)
    job = partial(jobs.monitor_bookings, table=table, listings=listings_df)
    _backfill(target, source, _BOOKING_SCHEMAS, job)
    return table.read()


def stream_reviews_to_hosts(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Attribute reviews to hosts by joining the review and booking streams."""
    target = Warehouse.at(spark, warehouse)
    table = target.table("live_host_reviews")
    _backfill(
        target,
        source,
        _REVIEW_SCHEMAS | _BOOKING_SCHEMAS,
        partial(jobs.attribute_reviews, table=table),
    )
    return table.read()

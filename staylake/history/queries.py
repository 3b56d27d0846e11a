"""Jobs that build and query history from the change feeds in a source folder."""

import logging
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.history import hosts, listings
from staylake.history.versions import (
    HISTORY_CONFIGS,
    HOST_HISTORY,
    LISTING_HISTORY,
    BackdatedRunError,
    HistoryConfig,
    rebuild_history,
    take_snapshot,
)
from staylake.models.staging import read_latest
from staylake.operators.frames import create_small_df, union_all
from staylake.operators.merge import replace_groups
from staylake.schemas import BOOKINGS
from staylake.session import map_concurrently
from staylake.sources.raw import arrived_between, read_feed
from staylake.sources.warehouse import Warehouse, store

logger = logging.getLogger(__name__)

SNAPSHOT_DATES = (date(2024, 7, 1), date(2024, 10, 1), date(2025, 1, 1))
# The last of these runs is backdated.
SNAPSHOT_TIMES = (
    datetime(2024, 12, 28),
    datetime(2024, 12, 28, 8),
    datetime(2024, 12, 28, 20),
    datetime(2025, 1, 1),
    datetime(2024, 12, 28, 12),
)
MID_YEAR = date(2024, 6, 30)


def _build_history_from_feed(
    spark: SparkSession, source: str, tracking: HistoryConfig
) -> DataFrame:
    return rebuild_history(read_feed(spark, source, tracking.entity), tracking)


def _get_incremental_batch(
    feed_df: DataFrame, run_date: date, run_dates: Sequence[date]
) -> DataFrame:
    """Return rows that arrived between the prior runs and this one. The latest run has no cutoff."""
    high_water_mark = max(run_dates[: run_dates.index(run_date)], default=None)
    return arrived_between(
        feed_df, high_water_mark, None if run_date == max(run_dates) else run_date
    )


def _run_snapshots(
    warehouse: Warehouse,
    source: str,
    tracking: HistoryConfig,
    run_dates: Sequence[date],
) -> DataFrame:
    """Snapshot the rows that arrived by each run date. The latest run reads all remaining rows."""
    table = warehouse.table(tracking.snapshot_table)
    feed_df = read_feed(warehouse.spark, source, tracking.entity)
    for run_date in run_dates:
        take_snapshot(
            table,
            _get_incremental_batch(feed_df, run_date, run_dates),
            tracking,
            run_date,
            only_new=True,
        )
    date_columns = {name: F.to_date(name) for name in ("valid_from", "valid_to")}
    return table.read().withColumns(date_columns).drop("version_id")


def snap_listings(
    spark: SparkSession,
    source: str,
    run_dates: Sequence[date] = SNAPSHOT_DATES,
    warehouse: str | None = None,
) -> DataFrame:
    """Snapshot price, room type, availability and rating per run date and return the history."""
    return _run_snapshots(
        Warehouse.at(spark, warehouse), source, LISTING_HISTORY, run_dates
    )


def snap_hosts(
    spark: SparkSession,
    source: str,
    run_dates: Sequence[date] = SNAPSHOT_DATES,
    warehouse: str | None = None,
) -> DataFrame:
    """Snapshot host status, rates and listing count per run date and return the history."""
    return _run_snapshots(
        Warehouse.at(spark, warehouse), source, HOST_HISTORY, run_dates
    )


def snap_by_run_time(
    spark: SparkSession,
    source: str,
    run_times: Sequence[datetime] = SNAPSHOT_TIMES,
    warehouse: str | None = None,
) -> DataFrame:
    """Snapshot listings and hosts at each run time and return both histories' tracked columns.

    Multiple runs per day are supported. Each run reads the rows that arrived by its run time, and
    the latest run reads all remaining rows. Backdated runs are rejected. The ``snapshot_runs``
    report records the outcome of each run.
    """
    target_warehouse = Warehouse.at(spark, warehouse)

    def snapshot_entity(tracking: HistoryConfig) -> tuple[DataFrame, list[tuple]]:
        table = target_warehouse.table(tracking.snapshot_table)
        entity = tracking.key.removesuffix("_id")
        feed_df = read_feed(spark, source, tracking.entity)
        outcomes = []
        for run_time in run_times:
            batch_df = _get_incremental_batch(feed_df, run_time, run_times)
            try:
                take_snapshot(table, batch_df, tracking, run_time, only_new=True)
                outcomes.append((entity, run_time, "taken"))
            except BackdatedRunError as error:
                logger.warning("A snapshot was refused: %s", error)
                outcomes.append((entity, run_time, "refused"))
        id_columns = (f"'{entity}' AS entity", f"{tracking.key} AS entity_id")
        return (
            table.read().selectExpr(*id_columns, *tracking.tracked, *metadata_columns),
            outcomes,
        )

    metadata_columns = ("ingestion_date", "valid_from", "valid_to", "is_current")
    history_dfs, outcomes = zip(
        *map_concurrently(spark, snapshot_entity, HISTORY_CONFIGS)
    )
    schema = "entity string, run_time timestamp_ntz, outcome string"
    runs_df = create_small_df(
        spark, [run for entity_outcomes in outcomes for run in entity_outcomes], schema
    )
    replace_groups(
        target_warehouse.report("snapshot_runs"),
        runs_df.distinct(),
        ["entity", "run_time"],
    )
    tracked_columns = (
        name for tracking in HISTORY_CONFIGS for name in tracking.tracked
    )
    return union_all(history_dfs).select(
        "entity", "entity_id", *tracked_columns, *metadata_columns
    )


def rebuild_listing_history(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Backfill and store the daily listing history."""
    return store(
        "listing_history",
        _build_history_from_feed(spark, source, LISTING_HISTORY),
        warehouse=warehouse,
    )


def rebuild_host_history(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Backfill and store the daily host history."""
    return store(
        "host_history",
        _build_history_from_feed(spark, source, HOST_HISTORY),
        warehouse=warehouse,
    )


def report_price_history(
    spark: SparkSession, source: str, listing_id: str = "LST-001"
) -> DataFrame:
    """Return one listing's versions and prices in chronological order."""
    return listings.get_price_history(
        _build_history_from_feed(spark, source, LISTING_HISTORY), listing_id
    )


def listings_as_of_date(
    spark: SparkSession, source: str, as_of_date: date = MID_YEAR
) -> DataFrame:
    """Compare each listing's current version with the version valid on ``as_of_date``."""
    return listings.compare_current_to_as_of(
        _build_history_from_feed(spark, source, LISTING_HISTORY), as_of_date
    )


def listing_price_changes(spark: SparkSession, source: str) -> DataFrame:
    """Return numeric price changes with the percentage change and days at the old price."""
    return listings.find_price_changes(
        _build_history_from_feed(spark, source, LISTING_HISTORY)
    )


def price_change_response(
    spark: SparkSession, source: str, days: int = 28
) -> DataFrame:
    """Count a listing's bookings in the days before and after each of its price changes."""
    changes_df = listing_price_changes(spark, source).drop("days_at_old_price")
    return listings.count_bookings_around_changes(
        changes_df, read_latest(spark, source, BOOKINGS), days
    )


def month_end_listing_supply(spark: SparkSession, source: str) -> DataFrame:
    """Return month-end listing counts and listed prices per city and room type."""
    return listings.compute_month_end_supply(rebuild_listing_history(spark, source))


def bookings_at_listed_price(spark: SparkSession, source: str) -> DataFrame:
    """Compare each booking's nightly price with the listed price as of the booking date."""
    bookings_df = read_latest(spark, source, BOOKINGS)
    return listings.compare_paid_to_listed_price(
        bookings_df, _build_history_from_feed(spark, source, LISTING_HISTORY)
    )


def superhost_spells(spark: SparkSession, source: str) -> DataFrame:
    """Return each host's continuous periods of superhost status."""
    return hosts.find_superhost_periods(
        _build_history_from_feed(spark, source, HOST_HISTORY)
    )


def listing_host_timeline(spark: SparkSession, source: str) -> DataFrame:
    """Return the intervals in which a listing's price and its host's status were both constant."""
    listing_history_df = _build_history_from_feed(spark, source, LISTING_HISTORY)
    return hosts.join_listing_and_host_history(
        listing_history_df, _build_history_from_feed(spark, source, HOST_HISTORY)
    )


def revenue_by_status_at_booking(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate monthly bookings and revenue by superhost status as of the booking date."""
    bookings_df = read_latest(spark, source, BOOKINGS)
    return hosts.aggregate_bookings_by_host_status(
        bookings_df, _build_history_from_feed(spark, source, HOST_HISTORY)
    )

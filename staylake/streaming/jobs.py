"""Streaming jobs. Each returns a DataStreamWriter that the caller starts with its own trigger.

Rows can arrive months late and must not be dropped, so watermarks cannot be used to expire state.
State therefore grows to table size and is stored as an append-only Parquet table on shared storage.
Spark's state store would send all rows of a hot key to one task. Here adaptive query execution
stays enabled, so skewed keys are aggregated or split as in any batch job, and each micro-batch
reads only the files that contain its keys. Results do not depend on micro-batch boundaries.

Static inputs are re-read for every batch, so pass them as materialized tables, one row per key.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from staylake.history.versions import HistoryConfig, daily_states, rebuild_history
from staylake.ingest.bronze import Bronze
from staylake.models.intermediate import enrich_bookings_with_recency
from staylake.models.revenue import (
    MARKET_COLUMNS,
    compute_revenue_metrics,
    aggregate_monthly_bookings,
)
from staylake.models.staging import stage_bookings, stage_reviews
from staylake.operators.frames import union_all
from staylake.operators.joins import lookup
from staylake.operators.latest import (
    get_ordering_columns,
    latest,
    latest_with_minimal_shuffle,
    get_superseded_records,
)
from staylake.operators.merge import replace_groups
from staylake.operators.sieve import Sieve
from staylake.quality.quarantine import count_daily_violations
from staylake.sources.folders import Scratch
from staylake.sources.table import LOADED_AT, Table
from staylake.sources.warehouse import Warehouse
from staylake.streaming.sinks import (
    accumulate_totals,
    append_once,
    create_idempotent_writer,
    state_table,
)
from staylake.streaming.state import KeyedState

_ROW_DIGEST = "unhex(sha2(to_json(struct(*)), 256))"
_REVIEW_COLUMNS = ["booking_id", "review_id", "rating", "reviewed_at"]
_BOOKING_COLUMNS = ["booking_id", "host_id"]


def auto_ingest(
    files: DataFrame, warehouse: Warehouse, by_name: bool = False
) -> DataStreamWriter:
    """Load incoming files into Bronze. The Bronze file log prevents loading a path twice."""
    bronze = Bronze(warehouse)
    writer = files.writeStream.option(
        "checkpointLocation", f"{warehouse.root}/bronze/checkpoint"
    )
    return writer.foreachBatch(lambda batch_df, _: bronze.load(batch_df, by_name))


def merge_bookings(
    raw: DataFrame, table: Table, listings: DataFrame, hosts: DataFrame
) -> DataStreamWriter:
    """Upsert the latest record for each booking, enriched with its listing and host.

    The table itself resolves each key to its latest record, so a batch reads no existing rows.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        latest_df = latest_with_minimal_shuffle(stage_bookings(batch_df), "booking_id")
        ordering_columns = get_ordering_columns(latest_df.columns, "booking_id")
        enriched_df = enrich_bookings_with_recency(latest_df, listings, hosts)
        replace_groups(
            table, enriched_df, "booking_id", ordering_columns, batch_id=batch_id
        )

    return create_idempotent_writer(raw, table, process_batch)


def maintain_history(
    deliveries: DataFrame, table: Table, tracking: HistoryConfig
) -> DataStreamWriter:
    """Incrementally maintain a table equal to ``rebuild_history`` over all records received.

    A late-arriving row can turn a previously unchanged record into a change, so the job stores
    every daily state and recomputes the versions for the keys in each batch. Each version keeps
    the load time of the record that opened it.
    """
    state = KeyedState(table, "daily_states", tracking.key)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = state.add(daily_states(batch_df, tracking), batch_id)
        versions_df = rebuild_history(
            incoming_df.union(state.earlier()), tracking, also=[LOADED_AT]
        )
        replace_groups(table, versions_df, tracking.key, batch_id=batch_id)

    return create_idempotent_writer(deliveries, table, process_batch)


def maintain_revenue(
    raw: DataFrame, table: Table, listings: DataFrame
) -> DataStreamWriter:
    """Incrementally maintain a revenue mart that counts only the latest record for each booking.

    Every booking in a batch is added to the totals. If a booking was seen before, the older of its
    two records is retracted, possibly from a different market or month.
    """
    state = KeyedState(table, "deliveries", "booking_id")
    totals_table = state_table(table, "totals")
    markets_df = listings.selectExpr("listing_id", *MARKET_COLUMNS, "true AS is_listed")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        latest_df = latest_with_minimal_shuffle(stage_bookings(batch_df), "booking_id")
        incoming_df = state.add(lookup(latest_df, markets_df, "listing_id"), batch_id)
        with Scratch(table.spark) as scratch:
            existing_df = scratch.keep(latest(state.earlier(), "booking_id"))
            candidates_df = Sieve(existing_df, "booking_id").candidates(incoming_df)
            superseded_df = get_superseded_records(
                candidates_df, existing_df, "booking_id"
            )
            signed_df = incoming_df.selectExpr("*", "1 AS sign").union(
                superseded_df.selectExpr("*", "-1")
            )
            delta_df = aggregate_monthly_bookings(
                signed_df.filter("is_listed"), MARKET_COLUMNS, "sign"
            )
            accumulate_totals(
                totals_table, delta_df, [*MARKET_COLUMNS, "month"], batch_id
            )
        table.replace(
            compute_revenue_metrics(totals_table.read().filter("bookings > 0")),
            batch_id=batch_id,
        )

    return create_idempotent_writer(raw, table, process_batch)


def append_reviews(raw: DataFrame, table: Table) -> DataStreamWriter:
    """Append staged reviews, dropping exact duplicates.

    State holds a ``digest`` of each row, keyed by review ID, so stored review text is never read.
    """
    state = KeyedState(table, "digests", "review_id")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        reviews_df = (
            stage_reviews(batch_df)
            .drop("arrived_at")
            .selectExpr("*", f"{_ROW_DIGEST} AS digest")
        )
        state.add(reviews_df.select("review_id", "digest").distinct(), batch_id)
        new_df = reviews_df.dropDuplicates(["digest"]).join(
            state.earlier(), "digest", "left_anti"
        )
        append_once(table, new_df.drop("digest"), batch_id)

    return create_idempotent_writer(raw, table, process_batch)


def monitor_bookings(
    raw: DataFrame, table: Table, listings: DataFrame
) -> DataStreamWriter:
    """Maintain daily counts of incoming bookings and their data quality violations."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        accumulate_totals(
            table,
            count_daily_violations(batch_df, listings),
            ["arrival_date"],
            batch_id,
        )

    return create_idempotent_writer(raw, table, process_batch)


def attribute_reviews(
    raw_reviews: DataFrame, raw_bookings: DataFrame, table: Table
) -> DataStreamWriter:
    """Join each review to every host of its booking and append the matches, in any arrival order.

    Both join sides are kept in state, and a match is new if and only if at least one side is new.
    The inputs are unioned so that each batch covers both; a row populates only one side's columns.
    """
    state = KeyedState(table, "facts", "booking_id")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = state.add(batch_df.distinct(), batch_id).drop(LOADED_AT)
        with Scratch(table.spark) as scratch:
            existing_df = scratch.keep(state.earlier().drop(LOADED_AT).distinct())
            new_df = incoming_df.subtract(existing_df)
            matches_df = _join_reviews_to_hosts(
                new_df, existing_df.union(new_df)
            ).union(_join_reviews_to_hosts(existing_df, new_df))
            append_once(table, matches_df, batch_id)

    streams = [
        stage_reviews(raw_reviews).select(_REVIEW_COLUMNS),
        stage_bookings(raw_bookings).select(_BOOKING_COLUMNS),
    ]
    return create_idempotent_writer(
        union_all(streams).filter("booking_id IS NOT NULL"), table, process_batch
    )


def _join_reviews_to_hosts(
    review_side_df: DataFrame, booking_side_df: DataFrame
) -> DataFrame:
    """Join the reviews in the first input to the hosts in the second on ``booking_id``."""
    reviews_df = review_side_df.filter("review_id IS NOT NULL").select(_REVIEW_COLUMNS)
    hosts_df = booking_side_df.filter("host_id IS NOT NULL").select(_BOOKING_COLUMNS)
    matches_df = lookup(reviews_df, hosts_df, "booking_id", "inner")
    return matches_df.select(
        "review_id", "booking_id", "host_id", "rating", "reviewed_at"
    )

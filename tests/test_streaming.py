"""Tests that streaming jobs produce the same table regardless of row order or failure point."""

import random
from dataclasses import replace
from functools import partial

import pyarrow.parquet as pq
import pytest

from staylake.history.versions import LISTING_HISTORY
from staylake.models.staging import read_latest
from staylake.operators import merge
from staylake.operators.frames import create_small_df
from staylake.schemas import BOOKINGS, HOSTS, LISTINGS
from staylake.streaming import jobs, queries, sinks
from staylake.streaming.arrivals import (
    backfill,
    read_parquet_stream,
    run_until_caught_up,
)
from staylake.streaming.state import KeyedState
from tests.compare import assert_same_rows, run_reference_sql
from tests.datasets import ENTITY_BY_TABLE, arrow_table, make_raw_row, read_table
from tests.plans import counting_rows
from tests.stops import fail_after_publishing, fail_before_publishing

RAW_BOOKINGS = {"raw_bookings": BOOKINGS.raw_schema}

# Reference query name -> (job, streaming sources, static inputs, state tables).
JOBS = {
    "stream_merge_bookings": (
        jobs.merge_bookings,
        ["raw_bookings"],
        [LISTINGS, HOSTS],
        [],
    ),
    "stream_revenue_mart": (
        jobs.maintain_revenue,
        ["raw_bookings"],
        [LISTINGS],
        ["deliveries", "totals"],
    ),
    "stream_booking_checks": (jobs.monitor_bookings, ["raw_bookings"], [LISTINGS], []),
    "stream_stage_reviews": (jobs.append_reviews, ["raw_reviews"], [], ["digests"]),
    "stream_listing_history": (
        lambda feed, table: jobs.maintain_history(feed, table, LISTING_HISTORY),
        ["listing_feed"],
        [],
        ["daily_states"],
    ),
    "stream_reviews_to_hosts": (
        jobs.attribute_reviews,
        ["raw_reviews", "raw_bookings"],
        [],
        ["facts"],
    ),
}


@pytest.mark.parametrize("name", JOBS)
def test_job_handles_unordered_rows_failures_and_replay(
    spark, awkward, warehouse, tmp_path, name
):
    job, stream_sources, static_entities, state_tables = JOBS[name]
    table = warehouse.table("result")
    dimensions = [read_latest(spark, awkward, entity) for entity in static_entities]

    def write_batch(batch_index: int) -> None:
        for source in stream_sources:
            rows = read_table(awkward, source)
            random.Random(3).shuffle(rows)
            (tmp_path / source).mkdir(exist_ok=True)
            batch = arrow_table(list(rows[0]), rows[batch_index::3])
            pq.write_table(batch, tmp_path / source / f"{batch_index}.parquet")

    def run_job() -> None:
        streams = [
            read_parquet_stream(
                spark, str(tmp_path / source), ENTITY_BY_TABLE[source].raw_schema
            )
            for source in stream_sources
        ]
        run_until_caught_up(job(*streams, table, *dimensions))

    write_batch(0)
    run_job()
    write_batch(1)
    for failing_table in (*state_tables, "result"):
        with fail_before_publishing(failing_table, version=2):
            run_job()
    write_batch(2)
    with fail_after_publishing("result", version=3):
        run_job()
    run_job()

    expected = run_reference_sql(awkward, name)
    assert_same_rows(table.read().select(expected.columns), expected.fetchall())
    assert table.version().number == 3


def test_late_records_only_update_history_from_their_effective_date(
    spark, warehouse, tmp_path
):
    table = warehouse.table("history")
    (tmp_path / "feed").mkdir()

    def ingest_prices(arrived: str, price_by_day: dict[int, str]) -> list[tuple]:
        rows = [
            make_raw_row(f"2024-03-{day:02}", arrived, listing_id="L", price_usd=price)
            for day, price in price_by_day.items()
        ]
        pq.write_table(
            arrow_table(LISTINGS.raw_schema.names, rows), tmp_path / "feed" / arrived
        )
        feed = read_parquet_stream(spark, str(tmp_path / "feed"), LISTINGS.raw_schema)
        run_until_caught_up(jobs.maintain_history(feed, table, LISTING_HISTORY))
        versions_df = table.read().selectExpr(
            "day(valid_from)", "day(valid_to)", "price_usd"
        )
        return sorted(versions_df.collect())

    oldest = (1, 3, "a")
    initial_history = ingest_prices("2024-04-01", {1: "a", 3: "b", 7: "b", 9: "c"})
    assert initial_history == [oldest, (3, 9, "b"), (9, None, "c")]
    unaffected_rows = table.scan().filter("price_usd = 'a'").collect()

    split_history = ingest_prices("2024-04-02", {5: "c"})
    assert split_history == [
        oldest,
        (3, 5, "b"),
        (5, 7, "c"),
        (7, 9, "b"),
        (9, None, "c"),
    ]
    assert ingest_prices("2024-04-03", {7: "c"}) == [
        oldest,
        (3, 5, "b"),
        (5, None, "c"),
    ]
    assert table.scan().filter("price_usd = 'a'").collect() == unaffected_rows


@pytest.mark.parametrize("files", [1, 3, 20])
def test_backfill_resumes_for_any_file_count(
    spark, awkward, warehouse, tmp_path, files
):
    rows = read_table(awkward, "raw_bookings")
    table = warehouse.table("result")
    folder = tmp_path / "raw_bookings.parquet"
    folder.mkdir()
    for part in range(files):
        pq.write_table(
            arrow_table(list(rows[0]), rows[part::files]), folder / f"{part} a.parquet"
        )
    listings_df = read_latest(spark, awkward, LISTINGS)

    def run_backfill() -> None:
        job = partial(jobs.monitor_bookings, table=table, listings=listings_df)
        backfill(warehouse, str(tmp_path), RAW_BOOKINGS, job, recut=True)

    with fail_before_publishing("result", version=2):
        run_backfill()
    run_backfill()
    run_backfill()

    assert_same_rows(
        table.read(), run_reference_sql(awkward, "stream_booking_checks").fetchall()
    )
    assert table.note("batch_id") == 2


def get_batch_sizes(warehouse, source: str, **options) -> list[int]:
    sizes = []

    def record_batch_sizes(stream):
        writer = stream.writeStream.option("checkpointLocation", warehouse.root)
        return writer.foreachBatch(lambda batch_df, _: sizes.append(batch_df.count()))

    backfill(warehouse, source, RAW_BOOKINGS, record_batch_sizes, **options)
    return sizes


def test_multi_file_backfill_respects_max_batch_bytes(awkward, warehouse, tmp_path):
    rows = read_table(awkward, "raw_bookings")[:10]
    folder = tmp_path / "raw_bookings.parquet"
    folder.mkdir()
    for part in range(13):
        pq.write_table(arrow_table(list(rows[0]), rows), folder / f"{part}.parquet")
    max_bytes = 2 * (folder / "0.parquet").stat().st_size
    assert get_batch_sizes(warehouse, str(tmp_path), max_batch_bytes=max_bytes) == [
        *[20] * 6,
        10,
    ]


def test_backfill_does_not_split_single_file_by_default(awkward, warehouse):
    assert get_batch_sizes(warehouse, awkward) == [
        len(read_table(awkward, "raw_bookings"))
    ]


@pytest.mark.parametrize(
    "name", [name for name in JOBS if name != "stream_booking_checks"]
)
def test_small_batch_avoids_full_scan(spark, awkward, warehouse, tmp_path, name):
    (job, stream_sources, static_entities, _), initial_row_count = JOBS[name], 30_000
    session = spark.newSession()
    # Force Spark to write as many files for kilobytes of test data as it would for gigabytes.
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    table = replace(warehouse, spark=session).table("result")
    dimensions = [read_latest(session, awkward, entity) for entity in static_entities]

    def ingest_batch(day: str, key_numbers) -> None:
        for source in stream_sources:
            entity = ENTITY_BY_TABLE[source]
            key_columns = ("listing_id", "booking_id", entity.key)
            row_ids = (
                dict.fromkeys(key_columns, f"K{number}") for number in key_numbers
            )
            batch = arrow_table(
                entity.raw_schema.names, [make_raw_row(day, **ids) for ids in row_ids]
            )
            (tmp_path / source).mkdir(exist_ok=True)
            pq.write_table(batch, tmp_path / source / day)
        schemas = {
            source: ENTITY_BY_TABLE[source].raw_schema for source in stream_sources
        }
        streams = [
            read_parquet_stream(session, str(tmp_path / source), schemas[source])
            for source in stream_sources
        ]
        run_until_caught_up(job(*streams, table, *dimensions))

    ingest_batch("2024-06-01", range(initial_row_count))
    with counting_rows(spark) as row_counts:
        ingest_batch("2024-01-01", [12_345, initial_row_count + 1])
    assert 0 < row_counts.read < initial_row_count / 5 and row_counts.written < 100


def test_rerun_in_same_warehouse_is_idempotent(spark, awkward, warehouse):
    first_run_df = queries.stream_booking_checks(spark, awkward, warehouse.root)
    version = warehouse.report("live_booking_checks").version()
    assert_same_rows(
        queries.stream_booking_checks(spark, awkward, warehouse.root), first_run_df
    )
    assert warehouse.report("live_booking_checks").version() == version


def test_keyed_state_is_preserved_after_compaction(spark, warehouse, monkeypatch):
    monkeypatch.setattr(merge, "MAX_LOOSE_FOLDERS", 2)
    state = KeyedState(warehouse.table("result"), "seen", "key")
    for batch_id in (0, 1, 2, 3, 3, 4):
        batch_df = create_small_df(
            spark, [("a", batch_id), (f"{batch_id}000", 9)], "key string, value int"
        )
        assert_same_rows(
            state.add(batch_df, batch_id).select(batch_df.columns), batch_df
        )
        assert_same_rows(state.earlier().select("value"), zip(range(batch_id)))


def test_appended_files_are_compacted_periodically(spark, warehouse, monkeypatch):
    monkeypatch.setattr(merge, "MAX_LOOSE_FOLDERS", 3)
    table = warehouse.table("result")
    for batch_id in (0, 1, 2, 3, 4, 4):
        sinks.append_once(
            table, spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id
        )
    assert len(table.read().inputFiles()) == 2
    assert_same_rows(table.read(), spark.range(5))

"""Tests for the shuffle volume of merges and marts. All data is synthetic."""

from datetime import date

import pytest

from staylake.functions.sql import aliased_columns
from staylake.models.intermediate import enrich_latest_bookings
from staylake.models.performance import host_mart
from staylake.models.staging import (
    stage_bookings,
    stage_hosts,
    stage_listings,
    stage_reviews,
)
from staylake.operators import merge, sieve
from staylake.operators.latest import latest, latest_with_minimal_shuffle
from staylake.plans.build import Build, Load
from staylake.schemas import BOOKINGS, HOSTS, LISTINGS, REVIEWS
from staylake.sources.raw import RawReader, timestamp_literal
from staylake.sources.warehouse import Warehouse
from staylake.streaming import jobs
from staylake.streaming.arrivals import read_parquet_stream, run_until_caught_up
from staylake.streaming.state import KeyedState
from tests.compare import assert_same_rows
from tests.datasets import make_raw_row, make_raw_df
from tests.plans import counting_rows

ROWS, WIDTH = 10_000, 512
# Size of one full shuffle of all rows, since the wide column does not compress.
TOTAL_PAYLOAD_BYTES = ROWS * WIDTH


def build_wide_string_expr(seed: str) -> str:
    return " || ".join(
        f"sha2(string({seed}) || '/{part}', 512)" for part in range(WIDTH // 128)
    )


def raw_bookings(spark, ids: range, day: str):
    column_exprs = dict.fromkeys(BOOKINGS.text_columns, "string(NULL)") | {
        "booking_id": "'B' || id",
        "listing_id": "'L'",
        "guest_id": build_wide_string_expr("id"),
        "check_in": f"'{day}'",
        "ingestion_date": f"'{day}'",
        "arrived_at": timestamp_literal(day),
    }
    return spark.range(ids.start, ids.stop, ids.step, 1).select(
        aliased_columns(**column_exprs)
    )


@pytest.fixture
def bookings(spark, tmp_path) -> str:
    """A directory of March and April booking files. The April file resends 1% of the bookings."""
    path = str(tmp_path / "raw_bookings.parquet")
    for step, day in ((1, "2024-03-01"), (100, "2024-04-01")):
        raw_bookings(spark, range(0, ROWS, step), day).write.parquet(
            path, mode="append"
        )
    return path


def assert_resent_records_replaced(df) -> None:
    monthly_counts = df.selectExpr("month(check_in) AS month").groupBy("month").count()
    assert_same_rows(monthly_counts, [(3, ROWS - ROWS // 100), (4, ROWS // 100)])


def stage_dimensions(spark):
    listing = make_raw_row("2024-01-01", listing_id="L", host_id="H", city="Town")
    return stage_listings(make_raw_df(spark, LISTINGS, listing)), stage_hosts(
        make_raw_df(spark, HOSTS)
    )


@pytest.mark.parametrize("blocks", [1, 4, sieve.BLOCKS])
def test_saturated_bloom_filter_does_not_affect_deduplication(
    spark, monkeypatch, blocks
):
    monkeypatch.setattr(sieve, "BLOCKS", blocks)
    monkeypatch.setattr("staylake.operators.latest.FEW_BYTES", 0)
    df = spark.range(3000).selectExpr(
        "nullif(string(id % 2500), '7') AS key",
        "nullif(id % 7 DIV 3, 0) AS ingestion_date",
        "id % 3 DIV 2 AS arrived_at",
    )
    assert_same_rows(latest_with_minimal_shuffle(df, "key"), latest(df, "key"))


def test_enrichment_shuffles_only_resent_bookings(spark, bookings, scratch):
    staged_df = stage_bookings(spark.read.parquet(bookings))
    with counting_rows(spark) as metrics:
        enriched_df = scratch.keep(
            enrich_latest_bookings(staged_df, *stage_dimensions(spark))
        )
    assert metrics.shuffled_bytes < TOTAL_PAYLOAD_BYTES / 4
    assert_resent_records_replaced(enriched_df)


@pytest.fixture
def large(spark, tmp_path) -> Warehouse:
    """A warehouse whose session has automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return Warehouse(session, str(tmp_path / "large"))


def test_compacting_large_merges_shuffles_only_replaced_rows(large, monkeypatch):
    monkeypatch.setattr(merge, "MAX_LOOSE_FOLDERS", 2)
    table = large.table("bookings")
    spark = large.spark
    for ids in (range(ROWS // 4), range(ROWS // 4, ROWS)):
        merge.upsert(table, raw_bookings(spark, ids, "2024-03-01"), "booking_id")
    with counting_rows(spark) as metrics:
        merge.upsert(
            table, raw_bookings(spark, range(0, ROWS, 100), "2024-04-01"), "booking_id"
        )
    assert len(table.version().files.paths) == 1
    assert metrics.shuffled_bytes < TOTAL_PAYLOAD_BYTES / 4
    assert_resent_records_replaced(table.read())


def test_state_lookup_shuffles_only_rows_matching_batch_keys(large):
    state = KeyedState(large.table("result"), "seen", "booking_id")
    spark = large.spark
    for batch_id, step in enumerate((1, 100)):
        state.add(raw_bookings(spark, range(0, ROWS, step), "2024-03-01"), batch_id)
    with counting_rows(spark) as metrics:
        matched_ids = sorted(row.booking_id for row in state.earlier().collect())
    assert metrics.shuffled_bytes < TOTAL_PAYLOAD_BYTES / 4
    assert matched_ids == sorted(f"B{i}" for i in range(0, ROWS, 100))


def test_catch_up_does_not_shuffle_unchanged_bookings(spark, large, bookings, tmp_path):
    for entity in (LISTINGS, HOSTS):
        make_raw_df(spark, entity).write.parquet(
            str(tmp_path / f"{entity.raw_table}.parquet")
        )

    def run_catch_up(cutoff: date | None) -> None:
        reader = RawReader(large.spark, str(tmp_path), cutoff)
        Build(large, reader, Load.CATCH_UP).store("int_bookings_enriched")

    run_catch_up(date(2024, 4, 1))
    with counting_rows(spark) as metrics:
        run_catch_up(None)
    assert metrics.shuffled_bytes < TOTAL_PAYLOAD_BYTES / 4
    assert_resent_records_replaced(large.table("int_bookings_enriched").read())


def test_streaming_merge_shuffles_only_resent_bookings(spark, bookings, warehouse):
    table = warehouse.table("result")
    stream = read_parquet_stream(spark, bookings, BOOKINGS.raw_schema)
    with counting_rows(spark) as metrics:
        run_until_caught_up(
            jobs.merge_bookings(stream, table, *stage_dimensions(spark))
        )
    assert metrics.shuffled_bytes < TOTAL_PAYLOAD_BYTES / 4
    assert_resent_records_replaced(table.read())


def test_review_join_prunes_bookings_to_booking_and_host_ids(large, bookings):
    spark = large.spark
    staged_df = stage_bookings(spark.read.parquet(bookings)).drop(
        "host_id", "listing_id"
    )
    listing_id_expr = build_wide_string_expr("pmod(hash(booking_id), 500)")
    bookings_df = staged_df.select(
        "*", *aliased_columns(host_id="'H'", listing_id=listing_id_expr)
    )
    stored_df = large.table("bookings").replace(bookings_df)
    review = make_raw_row("2024-05-01", review_id="R", booking_id="B100", rating="4")
    reviews = stage_reviews(make_raw_df(spark, REVIEWS, review))
    hosts = stage_hosts(
        make_raw_df(spark, HOSTS, make_raw_row("2024-01-01", host_id="H"))
    )
    with counting_rows(spark) as metrics:
        (host,) = host_mart(hosts, stored_df, reviews).collect()
    assert metrics.shuffled_bytes < TOTAL_PAYLOAD_BYTES / 4
    assert (host.total_bookings, host.active_listings) == (ROWS + ROWS // 100, 500)
    assert (host.total_reviews, host.avg_rating) == (2, 4)


def test_streaming_revenue_shuffles_bookings_only_to_update_state(
    spark, bookings, warehouse
):
    table, (listings, _) = warehouse.table("result"), stage_dimensions(spark)
    stream = read_parquet_stream(
        spark, bookings, BOOKINGS.raw_schema, max_batch_bytes=1
    )
    with counting_rows(spark) as metrics:
        run_until_caught_up(jobs.maintain_revenue(stream, table, listings))
    assert metrics.shuffled_bytes < TOTAL_PAYLOAD_BYTES * 1.5
    expected = [("2024-03", ROWS - ROWS // 100), ("2024-04", ROWS // 100)]
    assert_same_rows(table.read().select("booking_month", "total_bookings"), expected)

"""Tests for high-water mark merges, catch-up merges and snapshots."""

import shutil
from datetime import date, datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from staylake.history.queries import snap_by_run_time
from staylake.history.versions import LISTING_HISTORY, BackdatedRunError, take_snapshot
from staylake.ingest.bronze import Bronze
from staylake.ingest.landing import read_file_notifications
from staylake.models.catalog import get_step_models, read_models
from staylake.models.intermediate import ENRICHED_COLUMNS
from staylake.models.staging import stage_bookings, stage_hosts, stage_listings
from staylake.plans.arrivals import find_incremental_inputs
from staylake.plans.backlog import replay_months
from staylake.plans.build import Build, Load, LoadModeChangeError
from staylake.plans.incremental import merge_new_bookings
from staylake.plans.queries import merge_late_bookings, replay_monthly_merges
from staylake.schemas import BOOKINGS, ENTITIES, HOSTS, LISTINGS
from staylake.sources.raw import RawReader
from tests.compare import (
    assert_same_rows,
    latest_records,
    run_reference_sql,
    get_reference_records,
)
from tests.datasets import arrow_table, make_raw_row, make_raw_df, read_table
from tests.plans import counting_rows
from tests.stops import fail_before_publishing

MERGE_LOAD_MODES = [Load.INCREMENTAL, Load.CATCH_UP]


@pytest.fixture
def merge(spark, warehouse):
    """Merge one listing's bookings by high-water mark and return each stored booking's city."""
    table = warehouse.table("bookings")
    hosts = stage_hosts(make_raw_df(spark, HOSTS))

    def run_merge(
        dates: dict[str, str | None], city: str, overlap_days: int = 0
    ) -> dict[str, str]:
        rows = [
            make_raw_row(day, "2024-09-01", booking_id=key, listing_id="L")
            for key, day in dates.items()
        ]
        listing = make_raw_row("2024-01-01", listing_id="L", host_id="H", city=city)
        bookings = stage_bookings(make_raw_df(spark, BOOKINGS, *rows))
        listings = stage_listings(make_raw_df(spark, LISTINGS, listing))
        merge_new_bookings(table, bookings, listings, hosts, overlap_days)
        return dict(table.read().select("booking_id", "city").collect())

    return run_merge


def test_merges_only_rows_strictly_after_high_water_mark(merge):
    initial = {"kept": "2024-03-05", "undated": None, "resent": "2024-03-01"}
    assert merge(initial, "Old") == dict.fromkeys(initial, "Old")
    skipped = {"late": "2024-03-04", "same day": "2024-03-05", "undated too": None}
    stored = merge(
        initial | skipped | {"resent": "2024-03-06", "new": "2024-03-06"}, "New"
    )
    assert stored == {"kept": "Old", "undated": "Old", "resent": "New", "new": "New"}


def test_overlap_includes_rows_on_high_water_mark_date(merge):
    merge({"first": "2024-03-05"}, "Old")
    stored = merge(
        {"second": "2024-03-05", "late": "2024-03-04"}, "New", overlap_days=1
    )
    assert stored == {"first": "Old", "second": "New"}


@pytest.mark.parametrize("first", [{}, {"undated": None}])
def test_merges_nothing_when_high_water_mark_is_null(merge, first):
    merge(first, "Old")
    assert merge({"new": "2024-03-06"}, "New").keys() == first.keys()


@pytest.mark.parametrize("load", MERGE_LOAD_MODES)
@pytest.mark.parametrize("name", get_step_models("intermediate"))
def test_merge_is_idempotent(spark, awkward, warehouse, name, load):
    build = Build(warehouse, RawReader(spark, awkward), load)
    build.store(name)
    version_before = warehouse.table(name).version()
    build.store(name)
    assert warehouse.table(name).version() == version_before


def test_multiple_catch_up_runs_match_full_refresh(spark, awkward, warehouse):
    for cutoff in (date(2020, 1, 1), date(2024, 7, 1), date(2024, 12, 29), None):
        build = Build(warehouse, RawReader(spark, awkward, cutoff), Load.CATCH_UP)
        build.store_all(get_step_models("intermediate"))
    bookings, listings = (build[name] for name in get_step_models("intermediate"))
    expected = run_reference_sql(awkward, "merge_late_bookings").select(
        "* EXCLUDE (outcome)"
    )
    assert_same_rows(bookings.select(ENRICHED_COLUMNS), expected.fetchall())
    expected = run_reference_sql(awkward, "refresh_affected_listings").select(
        "* EXCLUDE (refreshed)"
    )
    assert_same_rows(listings.drop("computed_in"), expected.fetchall())


@pytest.fixture
def growing(sample, tmp_path):
    """A directory-based copy of the sample, and a function that adds a bookings file to it."""
    for entity in ENTITIES:
        name = f"{entity.raw_table}.parquet"
        (tmp_path / "a source" / name).mkdir(parents=True)
        shutil.copyfile(
            f"{sample}/{name}", tmp_path / "a source" / name / "first.parquet"
        )

    def add_bookings(*rows: dict) -> None:
        path = tmp_path / "a source" / "raw_bookings.parquet" / "one more.parquet"
        pq.write_table(arrow_table(BOOKINGS.raw_schema.names, rows), path)

    return str(tmp_path / "a source"), add_bookings


def test_tied_or_earlier_arrivals_merge_without_reprocessing(
    spark, sample, growing, warehouse
):
    source, add_bookings = growing
    before_df = merge_late_bookings(spark, source, warehouse=warehouse.root)
    latest_arrival = max(
        row["arrived_at"] for row in read_table(sample, "raw_bookings")
    )
    add_bookings(
        make_raw_row(
            "2024-12-31", str(latest_arrival), booking_id="tied", listing_id="L"
        ),
        make_raw_row("2024-03-01", booking_id="earlier", listing_id="L"),
    )
    after_df = merge_late_bookings(spark, source, warehouse=warehouse.root)
    assert warehouse.table("int_bookings_enriched").note("taken") == 2
    assert (
        before_df.exceptAll(after_df).isEmpty()
        and after_df.count() == before_df.count() + 2
    )


@pytest.mark.parametrize("load", MERGE_LOAD_MODES)
def test_daily_merge_has_low_write_amplification(
    spark, sample, growing, warehouse, load
):
    (source, add_bookings), name = growing, "int_bookings_enriched"
    build = Build(warehouse, RawReader(spark, source), load)
    build.store(name)
    initial_count = build[name].count()
    resent = [
        row | make_raw_row("2025-01-01")
        for row in read_table(sample, "raw_bookings")[::300]
    ]
    add_bookings(*resent, make_raw_row("2025-01-01", booking_id="new", listing_id="L"))
    with counting_rows(spark) as metrics:
        build.store(name)
    assert 0 < metrics.written < initial_count / 50
    assert metrics.read < initial_count * (1.1 if load is Load.CATCH_UP else 0.1)
    assert build[name].count() == initial_count + 1
    assert build[name].filter("ingestion_date = '2025-01-01'").count() > 0.9 * len(
        resent
    )


def test_listing_metrics_add_new_bookings_without_reading_old_ones(
    spark, growing, warehouse
):
    (source, add_bookings), name = growing, "int_listings_with_metrics"
    build = Build(warehouse, RawReader(spark, source), Load.CATCH_UP)
    booking = make_raw_row(
        "2024-01-01", booking_id="B", listing_id="LST-001", booking_status="pending"
    )

    def get_total_bookings() -> int:
        return build[name].filter("listing_id = 'LST-001'").first().total_bookings

    build.store(name)
    initial_total = get_total_bookings()
    raw_count = build["raw_bookings"].count()
    add_bookings(booking)
    with counting_rows(spark) as metrics:
        build.store(name)
    assert get_total_bookings() == initial_total + 1 and metrics.read < raw_count / 5

    # Overwrite the same file with more rows; its first row must not be counted twice.
    add_bookings(booking, booking, booking)
    build.store(name)
    assert get_total_bookings() == initial_total + 3


def test_loads_with_advancing_cutoff_read_each_row_exactly_once(
    spark, awkward, warehouse
):
    bronze = Bronze(warehouse)
    files = read_file_notifications(spark, awkward)
    table = warehouse.table("any")
    steps = {
        "'%plain.csv'": date(2024, 7, 2),
        "'%a%.csv'": date(2024, 12, 29),
        "'%'": None,
    }
    seen_rows = []
    for pattern, cutoff in steps.items():
        bronze.load(files.filter(f"path LIKE {pattern}"))
        inputs = find_incremental_inputs(
            table, bronze.reader(awkward, cutoff), ["raw_bookings"]
        )
        table.replace(spark.range(1), position=inputs.position)
        seen_rows += inputs.new["raw_bookings"].collect()
        assert inputs.is_exact
        assert_same_rows(seen_rows, inputs.whole["raw_bookings"])


def test_new_file_in_partitioned_source_keeps_partition_date(
    spark, warehouse, tmp_path
):
    table = warehouse.table("any")
    path = str(tmp_path / "raw_bookings.parquet")
    for day in ("2024-03-01", "2024-03-02"):
        df = make_raw_df(
            spark, BOOKINGS, make_raw_row(day, booking_id="B", listing_id="L")
        )
        df.write.partitionBy("ingestion_date").parquet(path, mode="append")
        inputs = find_incremental_inputs(
            table, RawReader(spark, str(tmp_path)), ["raw_bookings"]
        )
        table.replace(df, position=inputs.position)
        assert_same_rows(inputs.new["raw_bookings"].select(df.columns), df)


def test_changing_load_mode_requires_full_refresh(spark, awkward, warehouse):
    name = "int_bookings_enriched"
    reader = RawReader(spark, awkward)
    Build(warehouse, reader, Load.FULL).store(name)
    for load in MERGE_LOAD_MODES:
        with pytest.raises(LoadModeChangeError, match="full refresh"):
            Build(warehouse, reader, load).store(name)
        Build(warehouse, reader, load, full_refresh=True).store(name)
        df = warehouse.table(name).read()
        assert df.count() == df.select("booking_id").distinct().count() > 0


def compute_expected_merge_log(source: str) -> list[tuple]:
    """Compute the expected monthly merge log, with each run reading all rows received so far."""
    bookings = get_reference_records(source, "booking_deliveries")
    listings = get_reference_records(source, "listing_deliveries")
    months = {
        f"{row['arrived_at']:%Y-%m}" for row in read_table(source, "raw_bookings")
    }
    table, high_water_mark, log = {}, None, []
    for month in sorted(months):
        latest_listings, latest_bookings = (
            latest_records(
                [row for row in rows if f"{row['arrived_at']:%Y-%m}" <= month]
            )
            for rows in (listings, bookings)
        )
        batch = {
            key: row | {"city": latest_listings.get(row["listing_id"], {}).get("city")}
            for key, row in latest_bookings.items()
            if not log
            or (
                high_water_mark
                and row["ingestion_date"]
                and row["ingestion_date"] > high_water_mark
            )
        }
        updated = len(batch.keys() & table.keys())
        table |= batch
        high_water_mark = max(
            filter(None, (row["ingestion_date"] for row in table.values())),
            default=None,
        )
        without_city = sum(row["city"] is None for row in table.values())
        amount = sum(row["total_price_usd"] or Decimal(0) for row in table.values())
        log.append(
            (
                month,
                len(batch) - updated,
                updated,
                len(table),
                high_water_mark,
                without_city,
                amount,
            )
        )
    return log


def test_monthly_replay(spark, source):
    assert_same_rows(
        replay_monthly_merges(spark, source), compute_expected_merge_log(source)
    )


def test_interrupted_replay_resumes(spark, awkward, warehouse):
    table = warehouse.table("bookings")
    log = warehouse.report("log")
    models = read_models(spark, awkward)
    inputs = [models[name] for name in ("raw_bookings", "stg_listings", "stg_hosts")]
    for name, version in (("bookings", 2), ("log", 4)):
        with fail_before_publishing(name, version):
            replay_months(table, log, *inputs)
    replay_months(table, log, *inputs)
    expected = compute_expected_merge_log(awkward)
    assert_same_rows(log.read(), expected)
    assert table.version().number == len(expected)


def test_snapshots_are_idempotent_and_keep_every_version(spark, warehouse):
    table = warehouse.table("snap_listings")
    may = datetime(2024, 5, 1)
    june = datetime(2024, 6, 1)
    noon = datetime(2024, 6, 1, 12)

    def run_snapshot(run_time: date, **fields) -> set[tuple]:
        listings = make_raw_df(
            spark, LISTINGS, make_raw_row("2024-01-01", listing_id="L", **fields)
        )
        take_snapshot(table, listings, LISTING_HISTORY, run_time)
        versions = table.read().select("valid_from", "valid_to", "price_usd").collect()
        assert len(versions) == len(set(versions))
        return set(map(tuple, versions))

    assert run_snapshot(may.date(), price_usd="100") == {(may, None, "100")}
    assert run_snapshot(june, price_usd="100", city="Untracked") == {(may, None, "100")}
    changed = {(may, june, "100"), (june, None, "100.00")}
    assert run_snapshot(june, price_usd="100.00") == changed
    assert run_snapshot(june, price_usd="100.00") == changed
    assert run_snapshot(may, price_usd="100") == changed
    closed = {(may, june, "100"), (june, noon, "100.00")}
    assert run_snapshot(noon, price_usd="100") == closed | {(noon, None, "100")}
    assert run_snapshot(noon, price_usd=None) == closed | {
        (noon, noon, "100"),
        (noon, None, None),
    }
    version_before = table.version()
    with pytest.raises(BackdatedRunError):
        run_snapshot(datetime(2024, 6, 1, 8), price_usd="90")
    assert table.version() == version_before


def test_backdated_run_is_reported_and_reruns_add_no_versions(
    spark, awkward, warehouse
):
    first, second = (
        snap_by_run_time(spark, awkward, warehouse=warehouse.root) for _ in range(2)
    )
    assert_same_rows(second, first)
    refused_runs = (
        warehouse.report("snapshot_runs").read().filter("outcome = 'refused'")
    )
    assert_same_rows(
        refused_runs.select("run_time"), [(datetime(2024, 12, 28, 12),)] * 2
    )


def test_key_missing_from_source_keeps_its_open_version(spark, warehouse):
    table = warehouse.table("snap_listings")

    def run_snapshot(month: int, *keys: str) -> dict[str, tuple]:
        listings = make_raw_df(
            spark,
            LISTINGS,
            *(make_raw_row("2024-01-01", listing_id=key) for key in keys),
        )
        take_snapshot(table, listings, LISTING_HISTORY, date(2024, month, 1))
        return {row.version_id: row for row in table.scan().collect()}

    first = run_snapshot(5, "gone", "stays")
    second = run_snapshot(6, "stays", "new")
    assert first.items() < second.items()
    assert sorted(row.listing_id for row in second.values()) == ["gone", "new", "stays"]

"""Tests for end-to-end ELT runs, gated builds and selective rebuilds."""

from datetime import date, datetime
from pathlib import Path

import pytest

from staylake.models.catalog import MODELS, with_downstream
from staylake.plans.build import Build, Load
from staylake.plans.elt import STEP_TABLES, run_elt
from staylake.plans.journal import RunJournal
from staylake.plans.queries import elt_daily_runs, elt_full_run
from staylake.plans.release import run_gated_build, rebuild_changed
from staylake.quality.checks import BusinessRule
from staylake.quality.suite import SUITE
from staylake.schemas import BOOKINGS, ENTITIES
from staylake.sources.raw import RawReader
from staylake.sources.table import LOADED_AT
from tests.compare import assert_same_rows, run_reference_sql
from tests.datasets import csv_text, make_raw_row, read_table, write_source
from tests.landed import loaded_rows
from tests.stops import fail_before_publishing

MATERIALIZED_TABLES = [
    name for step in ("snapshot", "intermediate", "marts") for name in STEP_TABLES[step]
]


def versions(warehouse) -> dict[str, int]:
    return {
        name: warehouse.table(name).version().number for name in MATERIALIZED_TABLES
    }


def test_full_run_includes_raw_tables_and_landing_files(spark, source, tmp_path):
    bronze = {
        entity.raw_table: read_table(source, entity.raw_table)
        + [
            dict(zip(entity.raw_schema.names, row[1:]))
            for row in loaded_rows(source, entity)
        ]
        for entity in ENTITIES
    }
    expected = run_reference_sql(write_source(tmp_path, bronze), "table_summary")
    assert_same_rows(elt_full_run(spark, source), expected.fetchall())
    assert LOADED_AT in spark.table("stg_bookings").columns


def test_failed_run_resumes_with_same_run_id(spark, awkward, warehouse):
    def run_pipeline():
        options = {"load": Load.FULL, "run_id": "nightly", "retry_delay_seconds": 0}
        return run_elt(spark, awkward, warehouse.root, **options)

    with fail_before_publishing("mart_revenue"):
        run_pipeline()
    assert RunJournal(warehouse, "nightly").steps()["marts"]["status"] == "failed"
    assert (
        warehouse.report("run_steps").read().filter("error LIKE '%stopped%'").count()
        == 1
    )
    assert not warehouse.table("mart_revenue").exists()

    resumed_run = run_pipeline()

    attempts = dict(resumed_run.step_summary().select("step", "attempts").collect())
    assert attempts == {
        "snapshot": 1,
        "staging": 1,
        "intermediate": 1,
        "marts": 3,
        "test": 1,
    }
    assert versions(warehouse) == dict.fromkeys(MATERIALIZED_TABLES, 1)
    for name in MODELS.keys() & MATERIALIZED_TABLES:
        assert_same_rows(
            resumed_run.tables[name], run_reference_sql(awkward, name).fetchall()
        )


def test_later_run_without_new_rows_leaves_tables_unchanged(spark, awkward, warehouse):
    def run_pipeline(day: int) -> dict[str, list]:
        options = {"run_time": date(2025, 2, day), "retries": 0}
        tables = run_elt(spark, awkward, warehouse.root, **options).tables
        return {name: tables[name].collect() for name in MATERIALIZED_TABLES}

    first, second = run_pipeline(1), run_pipeline(2)
    for name in MATERIALIZED_TABLES:
        assert_same_rows(second[name], first[name])
    assert warehouse.report("test_results").read().count() == 2 * len(SUITE) == 116


def test_daily_merges_skip_late_rows_until_full_refresh(spark, tmp_path, warehouse):
    def make_booking(booking_id: str, price: str) -> dict:
        fields = {"total_price_usd": price, "booking_status": "completed"}
        return {"booking_id": booking_id, "listing_id": "L", "host_id": "H", **fields}

    def make_landing_file(
        partition_day: int, arrival_day: int, *bookings: dict
    ) -> dict:
        records = ([row.get(name, "") for name in BOOKINGS.fields] for row in bookings)
        return {
            "path": f"bookings/ingestion_date=2025-01-{partition_day}/{arrival_day}.csv",
            "arrived_at": datetime(2025, 1, arrival_day, 9),
            "content": csv_text([BOOKINGS.fields, *records]),
        }

    tables = {
        "raw_listings": [make_raw_row("2024-01-01", listing_id="L", host_id="H")],
        "raw_bookings": [make_raw_row("2024-12-01", **make_booking("old", "1"))],
        "landing_files": [
            make_landing_file(28, 28, make_booking("a", "10")),
            make_landing_file(
                29, 29, make_booking("a", "20"), make_booking("b", "100")
            ),
            make_landing_file(20, 29, make_booking("late", "1000")),
            make_landing_file(31, 31, make_booking("c", "10000")),
            make_landing_file(21, 31, make_booking("lost", "100000")),
        ],
    }
    source = write_source(tmp_path / "source", tables)
    with fail_before_publishing("daily_runs", version=2):
        elt_daily_runs(spark, source, warehouse=warehouse.root)
    report = (
        elt_daily_runs(spark, source, warehouse=warehouse.root)
        .orderBy("run_no")
        .collect()
    )

    def get_run_stats(name: str, *columns: str) -> list[tuple]:
        return [
            tuple(row[col] for col in columns)
            for row in report
            if row.table_name == name
        ]

    load_columns = ["load_mode", "rows_taken", "row_count"]
    modes = ["full", "merge"] * 2
    assert get_run_stats("int_bookings_enriched", *load_columns) == [
        *zip(modes, [2, 2, 4, 1], [2, 3, 4, 5])
    ]
    assert get_run_stats("int_listings_with_metrics", *load_columns) == [
        *zip(modes, [1, 0, 1, 0], [1] * 4)
    ]
    assert get_run_stats("mart_revenue", "revenue_usd") == [
        *zip([11, 121, 1121, 11121])
    ]
    assert get_run_stats("mart_listings", "revenue_usd") == [*zip([11, 11, 1131, 1131])]
    assert get_run_stats("raw_bookings", "row_count", "tests_failed") == [
        (2, 0),
        (5, 1),
        (5, 1),
        (7, 1),
    ]
    assert len(report) == 60


def test_selective_rebuild_leaves_other_tables_unchanged(spark, awkward, warehouse):
    build = Build(warehouse, RawReader(spark, awkward))
    build.store_all()
    versions_before = versions(warehouse)
    report = rebuild_changed(build, ["mart_listings"])
    assert versions(warehouse) == versions_before | {"mart_listings": 2}
    assert report.filter("tests_run > 0 OR blocks_release").isEmpty()


def test_selection_includes_downstream_models():
    marts = ["mart_listings", "mart_revenue", "mart_host_performance"]
    assert with_downstream(["stg_hosts"]) == [
        "stg_hosts",
        "int_bookings_enriched",
        *marts,
    ]
    with pytest.raises(ValueError, match="stg_guests"):
        with_downstream(["stg_guests"])


def test_failing_custom_check_blocks_table_writes(spark, awkward, warehouse):
    max_nights_rule = BusinessRule(
        "int_bookings_enriched", "short_stays", "nights > 30"
    )
    report = run_gated_build(
        Build(warehouse, RawReader(spark, awkward)), 5, [max_nights_rule]
    )
    assert dict(
        report.filter("status != 'passed'").select("table_name", "status").collect()
    ) == {
        "int_bookings_enriched": "failed",
        "mart_revenue": "skipped",
        "mart_host_performance": "skipped",
    }
    assert [path.name for path in Path(warehouse.root, "gold").iterdir()] == [
        "mart_listings"
    ]

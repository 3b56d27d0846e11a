"""Tests for custom data quality checks, the quarantine and build comparison."""

import pytest

from staylake.audits.differences import count_column_changes
from staylake.models.catalog import read_models
from staylake.operators.frames import create_small_df
from staylake.quality.checks import (
    AcceptedValues,
    NotNull,
    Relationship,
    BusinessRule,
    Unique,
)
from staylake.quality.quarantine import quarantine_invalid_bookings
from staylake.quality.runner import find_failing_values, run_checks
from staylake.quality.suite import SUITE
from tests.compare import assert_same_rows
from tests.datasets import make_raw_row, read_table, write_source


@pytest.fixture
def tables(spark):
    rooms = [
        (1, "it's"),
        (1, "a\\b"),
        (1, "${x}"),
        (2, "other"),
        (3, None),
        (None, "other"),
    ]
    return {
        "rooms": create_small_df(spark, rooms, "`house no` int, kind string"),
        "houses": create_small_df(spark, [(2,), (2,), (None,)], "`house no` int"),
    }


def test_each_check_type_counts_its_failures(tables):
    expected = {
        NotNull("rooms", "house no"): 1,
        Unique("rooms", "house no"): 1,
        Unique("rooms", "kind"): 1,
        AcceptedValues("rooms", "kind", ("it's", "a\\b", "${x}")): 1,
        AcceptedValues("rooms", "house no", (1, 2, 3)): 0,
        Relationship("rooms", "house no", "houses"): 4,
        BusinessRule("rooms", "short_kind", "length(kind) > 4 OR `house no` = 3"): 3,
    }
    results = run_checks(list(expected), tables, also_count=["houses"])
    assert results.failures == expected
    assert results.table_rows == {"rooms": 6, "houses": 3}
    assert results.exceeding(50) == [Relationship("rooms", "house no", "houses")]


def test_invalid_check_does_not_stop_other_checks(spark, tables):
    valid_checks = [NotNull("rooms", "kind"), Unique("houses", "house no")]
    invalid_checks = [
        NotNull("rooms", "no_such_column"),
        BusinessRule("rooms", "unfinished", "kind ="),
        BusinessRule("houses", "divides_by_zero", "1 / (`house no` - 2) > 0"),
        BusinessRule("rooms", "beyond_the_end", "split(kind, '@')[1] = 'x'"),
        BusinessRule("rooms", "bad_pattern", "kind RLIKE '('"),
        NotNull("romos", "kind"),
        Relationship("rooms", "house no", "hoses"),
    ]
    results = run_checks([*invalid_checks, *valid_checks], tables)
    assert results.failures == dict.fromkeys(valid_checks, 1)
    assert results.exceeding(100) == invalid_checks
    report = results.as_frame(spark)
    assert (
        report.filter("error IS NOT NULL AND failures IS NULL AND NOT passed").count()
        == 7
    )


def test_checks_weight_bookings_to_avoid_hot_key_join_fan_out(spark, tmp_path):
    duplicates = [
        make_raw_row("2024-01-01", booking_id="B", listing_id="L", host_id="H")
    ] * 5000
    tables = dict.fromkeys(("raw_bookings", "raw_listings", "raw_hosts"), duplicates)
    results = run_checks(SUITE, read_models(spark, write_source(tmp_path, tables)))
    assert (
        results.failures[NotNull("int_bookings_enriched", "total_price_usd")] == 5000**3
    )
    assert results.failures[Unique("int_bookings_enriched", "booking_id")] == 1
    assert results.table_rows["stg_bookings"] == 5000


def test_check_on_joined_column_uses_enriched_rows(spark, awkward):
    models = read_models(spark, awkward)
    name = "int_bookings_enriched"
    checks = [
        NotNull(name, "city"),
        NotNull(name, "nights"),
        NotNull("stg_bookings", "created_at"),
    ]
    expected = {check: check.offending_rows(models).count() for check in checks}
    assert run_checks(checks, models).failures == expected


def test_lists_failing_values_and_rows(tables):
    duplicates = find_failing_values([Unique("rooms", "house no")], tables)
    assert_same_rows(duplicates, [("rooms", "house no", "1", 3)])
    first_house_rows = [(1, "it's"), (1, "a\\b"), (1, "${x}")]
    expected_failures = {
        Relationship("rooms", "house no", "houses"): [*first_house_rows, (3, None)],
        Unique("rooms", "house no"): first_house_rows,
        NotNull("rooms", "kind"): [(3, None)],
        AcceptedValues("rooms", "house no", (1, 3)): [(2, "other")],
    }
    for check, rows in expected_failures.items():
        assert_same_rows(check.offending_rows(tables), rows)


def test_quarantine_preserves_raw_values_and_clean_table_is_valid(
    spark, sample, warehouse
):
    models = read_models(spark, sample)
    quarantined_df = quarantine_invalid_bookings(
        warehouse, models["raw_bookings"], models["stg_listings"]
    )
    clean_df = warehouse.table("clean_bookings").read()
    raw_rows = read_table(sample, "raw_bookings")

    quarantined_rows = [row[:-1] for row in quarantined_df.collect()]
    assert set(quarantined_rows) <= {tuple(row.values()) for row in raw_rows}
    assert clean_df.count() + len(quarantined_rows) == len(raw_rows)
    assert clean_df.dtypes == models["stg_bookings"].dtypes
    assert clean_df.filter("check_out <= check_in OR total_price_usd IS NULL").isEmpty()


def test_build_comparison_handles_duplicate_and_null_keys(spark):
    schema = "key string, price int, label string"
    old = [
        ("same", 1, "a"),
        ("same", 2, None),
        (None, 1, None),
        ("twice", 1, "a"),
        ("gone", 1, ""),
    ]
    new = [("same", 2, None), ("same", 1, "a"), (None, 1, ""), *[("twice", 1, "a")] * 2]
    changes = count_column_changes(
        *(create_small_df(spark, rows, schema) for rows in (old, new)), "key"
    )
    assert_same_rows(changes, [("price", 3, 1, 0, 1), ("label", 3, 2, 0, 1)])

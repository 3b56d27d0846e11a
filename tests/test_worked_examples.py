"""Tests for reports and audits against hand-calculated results on small synthetic datasets."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from staylake.analytics import queries as analytics
from staylake.audits import queries as audits
from staylake.history import queries as history
from staylake.schemas import BOOKINGS
from tests.compare import assert_same_rows
from tests.datasets import arrow_table, make_raw_row, write_source


def day(month_day: str) -> date:
    return date.fromisoformat(f"2024-{month_day}")


def make_delivery(on: str, arrived: str | None = None, **fields) -> dict:
    return make_raw_row(f"2024-{on}", f"2024-{arrived or on}", **fields)


def make_booking(
    booking_id,
    guest_id,
    created_on,
    check_in,
    check_out,
    price,
    status="completed",
    **delivery_kwargs,
) -> dict:
    stay_dates = {"check_in": f"2024-{check_in}", "check_out": f"2024-{check_out}"}
    ids = {
        "booking_id": booking_id,
        "listing_id": "L",
        "host_id": "H",
        "guest_id": guest_id,
    }
    attributes = {
        "total_price_usd": price,
        "booking_status": status,
        "created_at": f"2024-{created_on}",
    }
    nights = str((day(check_out) - day(check_in)).days)
    return make_delivery(
        **({"on": check_out} | delivery_kwargs),
        **ids,
        **stay_dates,
        **attributes,
        nights=nights,
    )


def write_table(folder: str, name: str, rows: list[dict], columns=None) -> None:
    pq.write_table(
        arrow_table(columns or list(rows[0]), rows), f"{folder}/{name}.parquet"
    )


LISTING = {
    "listing_id": "L",
    "host_id": "H",
    "city": "Avel",
    "room_type": "Entire home",
}
PRICE_HISTORY = {"01-01": "100", "02-10": "100.00", "03-01": "120", "03-20": "120"}
REVIEWER_BY_BOOKING = {"B1": "G1", "B2": "G1", "B4": "G3", "B9": "G1"}
STATUS_HISTORY = {"01-01": "true", "02-01": "false", "03-05": "TRUE"}


@pytest.fixture(scope="module")
def small(tmp_path_factory) -> str:
    """Dataset with one listing and host. B2 overlaps B1, B3 follows a long gap, B4 arrives late."""
    tables = {
        "raw_listings": [
            make_delivery("01-01", **LISTING, created_at="2024-02-02", min_nights="2")
        ],
        "raw_hosts": [make_delivery("01-01", host_id="H")] * 2,
        "raw_bookings": [
            make_booking("B1", "G1", "01-10", "01-30", "02-02", "300"),
            make_booking("B2", "G2", "02-01", "02-01", "02-03", "100"),
            make_booking("B3", "G1", "03-10", "04-10", "04-12", "300"),
            make_booking(
                "B4",
                "G3",
                "02-20",
                "03-01",
                "03-02",
                "50",
                "cancelled",
                arrived="05-01",
            ),
        ],
        "raw_reviews": [
            make_delivery(
                "05-01",
                review_id=f"R{n}",
                booking_id=booking_id,
                listing_id="L",
                reviewer_id=guest_id,
            )
            for n, (booking_id, guest_id) in enumerate(REVIEWER_BY_BOOKING.items())
        ],
        "listing_feed": [
            make_delivery(on, **LISTING, price_usd=price)
            for on, price in PRICE_HISTORY.items()
        ],
        "host_feed": [
            make_delivery(on, host_id="H", superhost=flag)
            for on, flag in STATUS_HISTORY.items()
        ],
    }
    folder = write_source(tmp_path_factory.mktemp("small"), tables)
    draft_row = make_delivery("02-10", listing_id="L", night="2024-02-04", state="open")
    final_rows = [
        make_delivery("02-29", listing_id="L", night=f"02/0{night}/2024", state=state)
        for night, state in enumerate(
            ["Booked", "blocked", "booked\t", "blocked", "open", "?"], 1
        )
    ]
    write_table(folder, "listing_calendar", [draft_row, *final_rows])
    return folder


EXAMPLES = {
    analytics.nightly_occupancy: (
        "stay_month, stays, booked_nights, earned_usd",
        [("2024-01", 1, 2, 200.0), ("2024-02", 2, 2, 200.0), ("2024-04", 1, 2, 300.0)],
    ),
    analytics.city_yield: (
        "stay_month, listed_nights, booked_nights, occupancy_pct, usd_per_listed_night",
        [
            ("2024-01", 2, 2, 100.0, 100.0),
            ("2024-02", 29, 2, 200 / 29, 200 / 29),
            ("2024-03", 31, 0, 0.0, 0.0),
            ("2024-04", 30, 2, 200 / 30, 10.0),
        ],
    ),
    analytics.calendar_occupancy: ("*", [("L", "2024-02", 4, 1, 2, 50.0, 50.0, 1, 1)]),
    analytics.vacancy_gaps: ("*", [("L", day("02-03"), day("04-10"), 67, 2, False)]),
    analytics.audit_overlapping_stays: (
        "booking_id, overlapping_stays",
        [("B1", 1), ("B2", 1)],
    ),
    analytics.guest_retention: (
        "cohort_month, months_since, retention_pct",
        [
            *(
                ("2024-01", offset, pct)
                for offset, pct in enumerate([100.0, 0.0, 0.0, 100.0])
            ),
            *(("2024-02", offset, pct) for offset, pct in enumerate([100.0, 0.0, 0.0])),
        ],
    ),
    audits.audit_skipped_bookings: (
        "booking_id, high_water_mark, reason, is_lost",
        [("B4", day("04-12"), "late", True)],
    ),
    audits.audit_review_links: (
        "review_id, problem",
        [("R1", "other_guest"), ("R2", "cancelled_stay"), ("R3", "unknown_booking")],
    ),
    audits.audit_mart_totals: (
        "*",
        [
            ("latest_bookings", 3, 700, 0, 0),
            ("stg_bookings", 3, 700, 0, 0),
            ("mart_listings", 6, 1400, 3, 700),
            ("mart_revenue", 8, 1400, 5, 700),
            ("mart_host_performance", 16, 3000, 13, 2300),
        ],
    ),
    history.listing_price_changes: ("*", [("L", day("03-01"), 100, 120, 20.0, 60)]),
    history.price_change_response: ("bookings_before, bookings_after", [(1, 1)]),
    history.month_end_listing_supply: (
        "month_end, listings, median_price_usd",
        [(day("01-31"), 1, 100.0), (day("02-29"), 1, 100.0), (day("03-31"), 1, 120.0)],
    ),
    history.bookings_at_listed_price: (
        "booking_id, listed_price_usd, price_ratio",
        [("B1", 100, 1.0), ("B2", 100, 0.5), ("B3", 120, 1.25), ("B4", 100, 0.5)],
    ),
    history.superhost_spells: (
        "spell_no, spell_start, spell_days",
        [(1, day("01-01"), 31), (2, day("03-05"), None)],
    ),
    history.listing_host_timeline: (
        "price_usd, is_superhost",
        [(100, True), (100, False), (100, False), (120, False), (120, True)],
    ),
    history.revenue_by_status_at_booking: (
        "created_month, host_status, bookings, cancelled_bookings, revenue_usd",
        [
            ("2024-01", "superhost", 1, 0, 300),
            ("2024-02", "regular", 2, 1, 100),
            ("2024-03", "superhost", 1, 0, 300),
        ],
    ),
}


@pytest.mark.parametrize("query", EXAMPLES)
def test_query_returns_expected_rows(spark, small, query):
    columns, expected = EXAMPLES[query]
    assert_same_rows(query(spark, small).select(columns.split(", ")), expected)


def test_as_of_query_returns_version_valid_on_date(spark, small):
    result_df = history.listings_as_of_date(spark, small, day("02-29"))
    columns = ["past_since", "past_price_usd", "current_price_usd", "later_versions"]
    assert_same_rows(result_df.select(columns), [(day("02-10"), 100, 120, 1)])


def test_audits_detect_stale_listing_metrics_and_revenue_restatements(spark, small):
    stale_df = audits.audit_stale_listing_metrics(spark, small, day("03-01"))
    assert_same_rows(stale_df, [("L", "stale", 2, 3, 400, 700, 0, 4)])
    restated_df = audits.audit_revenue_restatements(spark, small, day("03-01"))
    assert {tuple(row[1:]) for row in restated_df.collect()} == {(2, 0, 2, 0)}


def test_audit_distinguishes_failed_conversions_from_nulls(spark, tmp_path):
    rows = [
        make_delivery("01-01", nights=text)
        for text in ("2", " 3.0", None, "n/a", "n/a", "two")
    ]
    result_df = audits.audit_failed_conversions(
        spark, write_source(tmp_path, {"raw_bookings": rows})
    )
    nights_df = result_df.filter("column_name = 'nights'")
    assert_same_rows(nights_df, [("raw_bookings", "nights", 1, 3, 2, "n/a")])


def test_booking_pace_counts_revenue_from_booking_creation_date(spark, small):
    april_df = analytics.booking_pace(spark, small, [23, 22]).filter(
        "stay_month = '2024-04'"
    )
    assert_same_rows(
        april_df.select("days_ahead", "revenue_share_pct"), [(23, 0.0), (22, 100.0)]
    )


def test_volume_audit_detects_ongoing_outage(spark, tmp_path):
    tables = {
        "raw_bookings": [
            make_delivery("03-01"),
            make_delivery("03-03"),
            make_raw_row("2099-01-01", "2024-03-03"),
        ],
        "raw_reviews": [make_delivery("03-05")],
    }
    volumes_df = audits.audit_delivery_volumes(spark, write_source(tmp_path, tables))
    result_df = volumes_df.filter(
        "table_name = 'raw_bookings' AND year(ingestion_date) = 2024"
    )
    expected = [(1, "usual", None), (2, "silent", 1), (3, "after_gap", 1)]
    expected += [(4, "silent", 1), (5, "silent", 2)]
    assert_same_rows(
        result_df.selectExpr("day(ingestion_date)", "finding", "silent_days"), expected
    )
    assert (
        volumes_df.filter("table_name = 'raw_hosts' AND finding = 'silent'").count()
        == 5
    )


def test_seasonality_detects_summer_peak_and_ignores_growth_trend(spark, tmp_path):
    demand_by_city = {
        "Peak": lambda month: 13 if month % 12 == 6 else 1,
        "Growth": lambda month: 1 + month,
    }
    rows = [
        make_delivery(
            "12-31",
            booking_id=f"{city}{month}-{n}",
            listing_id=city,
            booking_status="completed",
        )
        | {
            "check_in": f"{month % 12 + 1:02}/01/{2023 + month // 12}",
            "check_out": "2025-01-01",
        }
        for city, get_stay_count in demand_by_city.items()
        for month in range(24)
        for n in range(get_stay_count(month))
    ]
    listings = [
        make_delivery("01-01", listing_id=city, host_id="H", city=city)
        for city in demand_by_city
    ]
    folder = write_source(
        tmp_path, {"raw_bookings": rows[::2], "raw_listings": listings}
    )
    write_table(folder, "booking_archive", rows[1::2], BOOKINGS.raw_schema.names)
    expected = [
        ("Peak", month, 650.0 if month == 7 else 50.0) for month in range(1, 13)
    ]
    expected += [("Growth", month, 100.0) for month in range(1, 13)]
    result_df = analytics.city_seasons(spark, folder).select(
        "city", "calendar_month", "season_pct"
    )
    assert_same_rows(result_df, expected)

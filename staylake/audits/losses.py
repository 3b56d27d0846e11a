"""Audits for rows that are dropped or miscounted before they reach the Gold layer."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.functions.measures import (
    IS_CANCELLED,
    IS_REVENUE_GENERATING,
    coalesce_zero,
    sum_amounts,
)
from staylake.functions.sql import listed, literal, aliased_columns
from staylake.operators.frames import union_all
from staylake.operators.joins import flag_matches, lookup, semi_join
from staylake.operators.latest import latest
from staylake.schemas import AMOUNT
from staylake.sources.folders import stored

# Booking columns used to validate reviews.
STAY_DETAIL_COLUMNS = [
    "listing_id",
    "guest_id",
    "host_id",
    "check_out",
    "booking_status",
]

_COMPARED_METRICS = ("bookings", "revenue_usd", "reviews")


def find_skipped_bookings(bookings: DataFrame) -> DataFrame:
    """Return staged rows skipped by a daily merge with a strict high-water mark, with the reason.

    ``is_lost`` flags bookings for which every row is skipped.
    """
    required_cols = (
        "booking_id",
        "ingestion_date",
        "total_price_usd",
        "date(arrived_at) AS arrival_date",
    )
    arrivals = stored(bookings.selectExpr(*required_cols))
    # There is one row per calendar day, so an unpartitioned window and a broadcast are safe.
    prior_days_window = (
        "ORDER BY arrival_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    high_water_marks = arrivals.groupBy("arrival_date").agg(
        *aliased_columns(
            high_water_mark=f"max(max(ingestion_date)) OVER ({prior_days_window})"
        )
    )
    skip_reason = """CASE
        WHEN ingestion_date IS NULL AND high_water_mark IS NOT NULL THEN 'no_date'
        WHEN ingestion_date = high_water_mark THEN 'same_day'
        WHEN ingestion_date < high_water_mark THEN 'late'
    END AS reason"""
    classified = arrivals.join(
        F.broadcast(high_water_marks), "arrival_date"
    ).selectExpr(
        "booking_id",
        "arrival_date",
        "ingestion_date",
        "high_water_mark",
        "total_price_usd",
        skip_reason,
    )
    skipped = stored(classified.filter("reason IS NOT NULL"))
    merged_versions = semi_join(
        classified.filter("reason IS NULL"), skipped, "booking_id"
    )
    flagged = flag_matches(skipped, merged_versions, "booking_id", "_taken")
    return flagged.selectExpr(*skipped.columns, "NOT _taken AS is_lost")


def find_drifted_listings(
    stored_metrics: DataFrame, fresh_metrics: DataFrame
) -> DataFrame:
    """Find listings that are missing from the stored metrics or differ from recomputed totals."""

    def select_totals(df: DataFrame, side: str) -> DataFrame:
        metrics = listed(f"total_{name} AS {name}" for name in _COMPARED_METRICS)
        return df.selectExpr("listing_id", f"struct({metrics}) AS {side}")

    comparison_cols = [
        f"{side}.{name} AS {side}_{name}"
        for name in _COMPARED_METRICS
        for side in ("stored", "fresh")
    ]
    return (
        select_totals(fresh_metrics, "fresh")
        .join(select_totals(stored_metrics, "stored"), "listing_id", "left")
        .filter("NOT stored <=> fresh")
        .selectExpr(
            "listing_id",
            "IF(stored IS NULL, 'missing', 'stale') AS finding",
            *comparison_cols,
        )
    )


def reconcile_totals(bookings: DataFrame, marts: Mapping[str, DataFrame]) -> DataFrame:
    """Reconcile booking and revenue totals in staging and each mart with deduplicated bookings."""

    def compute_totals(
        name: str, df: DataFrame, count_expr: str, amount_col: str
    ) -> DataFrame:
        sums = aliased_columns(
            bookings=coalesce_zero(f"sum({count_expr})"),
            revenue_usd=coalesce_zero(sum_amounts(amount_col)),
        )
        return df.agg(*aliased_columns(source_name=literal(name)), *sums)

    def diff_from_baseline(column: str) -> str:
        # This unpartitioned window only has one row of totals per table.
        return f"{column} - max(IF(source_name = 'latest_bookings', {column}, NULL)) OVER ()"

    booking_sources = {
        "latest_bookings": latest(
            bookings, "booking_id", ["total_price_usd", "booking_status"]
        ),
        "stg_bookings": bookings,
    }
    source_totals = [
        compute_totals(name, df.filter(IS_REVENUE_GENERATING), "1", "total_price_usd")
        for name, df in booking_sources.items()
    ]
    mart_totals = [
        compute_totals(name, df, "total_bookings", "total_revenue_usd")
        for name, df in marts.items()
    ]
    diff_cols = aliased_columns(
        bookings_gap=diff_from_baseline("bookings"),
        revenue_gap_usd=f"cast({diff_from_baseline('revenue_usd')} AS {AMOUNT})",
    )
    return union_all([*source_totals, *mart_totals]).select("*", *diff_cols)


def find_unmatched_reviews(reviews: DataFrame, bookings: DataFrame) -> DataFrame:
    """Return reviews that do not match a valid stay, each with its first failed check.

    Both inputs must have one row per ID.
    """
    stays = bookings.select("booking_id", *STAY_DETAIL_COLUMNS)
    failure_reason = f"""CASE
        WHEN booking_id IS NULL THEN 'no_booking_id'
        WHEN _booked_listing IS NULL THEN 'unknown_booking'
        WHEN listing_id != _booked_listing THEN 'other_listing'
        WHEN reviewer_id != guest_id THEN 'other_guest'
        WHEN {IS_CANCELLED} THEN 'cancelled_stay'
        WHEN reviewed_at < check_out THEN 'before_check_out'
    END AS problem"""
    return (
        lookup(
            reviews,
            stays.withColumnRenamed("listing_id", "_booked_listing"),
            "booking_id",
        )
        .selectExpr("review_id", "booking_id", "listing_id", "host_id", failure_reason)
        .filter("problem IS NOT NULL")
    )

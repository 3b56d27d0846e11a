"""Approximate distinct counts and quantiles using mergeable, bounded-size sketches."""

from pyspark.sql import DataFrame

from staylake.functions.measures import IS_REVENUE_GENERATING, format_month
from staylake.functions.sketches import (
    merge_sketches,
    estimate_distinct_count,
    build_sketch,
)
from staylake.functions.sql import literal, aliased_columns
from staylake.operators.joins import lookup

_QUANTILES = {"p50_usd": 0.5, "p90_usd": 0.9, "p99_usd": 0.99}
# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
# Indexed by the ``grouping_id`` of a cube over city and month.
_GRAINS = ["city_month", "city", "month", "all"]


def estimate_host_activity(bookings: DataFrame) -> DataFrame:
    """Count booking rows and estimate distinct listings and guests per host."""
    metrics = aliased_columns(
        booking_rows="count(*)",
        active_listings=estimate_distinct_count(build_sketch("listing_id")),
        guests=estimate_distinct_count(build_sketch("guest_id")),
    )
    return bookings.filter("host_id IS NOT NULL").groupBy("host_id").agg(*metrics)


def guest_summaries(bookings: DataFrame, listings: DataFrame) -> DataFrame:
    """Build a guest sketch per city and check-in month. ``listings`` must have one row per ID."""
    valid_bookings = bookings.filter("guest_id IS NOT NULL AND check_in IS NOT NULL")
    return (
        lookup(
            valid_bookings, listings.select("listing_id", "city"), "listing_id", "inner"
        )
        .groupBy("city", *aliased_columns(booking_month=format_month("check_in")))
        .agg(
            *aliased_columns(
                booking_rows="count(*)", guest_sketch=build_sketch("guest_id")
            )
        )
    )


def estimate_distinct_guests(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct guests by city and month, city, month and overall."""
    metrics = aliased_columns(
        grain=f"{literal(_GRAINS)}[grouping_id()]",
        booking_rows="sum(booking_rows)",
        guests=estimate_distinct_count(merge_sketches("guest_sketch")),
    )
    totals = sketches.cube("city", "booking_month").agg(*metrics)
    return totals.select("grain", "city", "booking_month", "booking_rows", "guests")


def estimate_booking_value_quantiles(
    bookings: DataFrame, listings: DataFrame
) -> DataFrame:
    """Estimate price quantiles of revenue-generating bookings per city and room type.

    Both inputs must have one row per ID.
    """
    priced_bookings = bookings.filter(
        f"{IS_REVENUE_GENERATING} AND total_price_usd IS NOT NULL"
    )
    probabilities = literal([*_QUANTILES.values()])
    estimates = (
        f"percentile_approx(total_price_usd, {probabilities}, {_QUANTILE_ACCURACY})"
    )
    quantiles = {name: f"{estimates}[{index}]" for index, name in enumerate(_QUANTILES)}
    return (
        lookup(
            priced_bookings,
            listings.select("listing_id", "city", "room_type"),
            "listing_id",
            "inner",
        )
        .groupBy("city", "room_type")
        .agg(*aliased_columns(bookings="count(*)", **quantiles))
    )

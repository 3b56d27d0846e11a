"""Intermediate (Silver) tables between staging and the marts."""

from pyspark.sql import DataFrame

from staylake.functions.measures import (
    IS_REVENUE_GENERATING,
    coalesce_zero,
    safe_divide,
    sum_amounts,
)
from staylake.functions.sql import aliased_columns
from staylake.operators.joins import lookup
from staylake.operators.latest import latest, latest_with_minimal_shuffle
from staylake.schemas import RATINGS, SUB_RATINGS

ENRICHED_COLUMNS = [
    "booking_id",
    "listing_id",
    "guest_id",
    "host_id",
    "host_name",
    "is_superhost",
    "city",
    "neighbourhood",
    "room_type",
    "listing_price_usd",
    "check_in",
    "check_out",
    "nights",
    "total_price_usd",
    "booking_status",
    "payment_method",
    "ingestion_date",
]

LISTING_OFFER_COLUMNS = [
    "neighbourhood",
    "city",
    "country",
    "room_type",
    "price_usd",
    "min_nights",
    "max_nights",
    "availability_365",
]

BOOKING_METRICS = ["total_bookings", "total_revenue_usd", "avg_booking_value"]

# Listing and host attributes joined onto each booking.
_LISTING_DETAIL_COLUMNS = ["city", "neighbourhood", "room_type", "price_usd"]
_HOST_DETAIL_COLUMNS = ["host_name", "is_superhost"]


def enrich_bookings(
    bookings: DataFrame, listings: DataFrame, hosts: DataFrame
) -> DataFrame:
    """Left join listing and host details using each booking's ``listing_id`` and ``host_id``.

    Unmatched join keys produce nulls. Duplicate listing or host keys fan out the booking.
    """
    return enrich_bookings_with_recency(bookings, listings, hosts).drop(
        "created_at", "arrived_at"
    )


def enrich_bookings_with_recency(
    bookings: DataFrame, listings: DataFrame, hosts: DataFrame
) -> DataFrame:
    """Enrich bookings like ``enrich_bookings``, keeping the two columns that order row versions."""
    bookings_with_listings = lookup(
        bookings, listings.select("listing_id", *_LISTING_DETAIL_COLUMNS), "listing_id"
    )
    return (
        lookup(
            bookings_with_listings,
            hosts.select("host_id", *_HOST_DETAIL_COLUMNS),
            "host_id",
        )
        .withColumnRenamed("price_usd", "listing_price_usd")
        .selectExpr(*ENRICHED_COLUMNS, "created_at", "arrived_at")
    )


def enrich_latest_bookings(
    bookings: DataFrame, listings: DataFrame, hosts: DataFrame
) -> DataFrame:
    """Apply ``enrich_bookings_with_recency`` to the latest row per ID of each input.

    Returns one row per booking.
    """
    return enrich_bookings_with_recency(
        latest_with_minimal_shuffle(bookings, "booking_id"),
        latest(listings, "listing_id", _LISTING_DETAIL_COLUMNS),
        latest(hosts, "host_id", _HOST_DETAIL_COLUMNS),
    )


def aggregate_booking_totals(bookings: DataFrame) -> DataFrame:
    """Aggregate revenue-generating bookings per listing.

    The counts and sums are additive, so they can be updated incrementally.
    """
    agg_exprs = aliased_columns(
        bookings="count(*)",
        priced="count(total_price_usd)",
        revenue=sum_amounts("total_price_usd"),
    )
    return bookings.filter(IS_REVENUE_GENERATING).groupBy("listing_id").agg(*agg_exprs)


def aggregate_review_totals(reviews: DataFrame) -> DataFrame:
    """Compute the review count and the sums and counts of all five ratings per listing."""
    sum_exprs = {f"{name}_sum": f"sum({name})" for name in RATINGS}
    count_exprs = {f"{name}_given": f"count({name})" for name in RATINGS}
    return reviews.groupBy("listing_id").agg(
        *aliased_columns(reviews="count(*)", **sum_exprs, **count_exprs)
    )


def listings_with_metrics(
    listings: DataFrame, bookings: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Add revenue-generating booking totals and average review ratings to listings.

    Missing metrics default to 0, except ``avg_rating``, which falls back to the listing's own
    rating. Booking and review metrics are joined separately so Spark can eliminate an unused join.
    """
    with_booking_totals = lookup(
        listings, aggregate_booking_totals(bookings), "listing_id"
    )
    return compute_listing_metrics(
        lookup(with_booking_totals, aggregate_review_totals(reviews), "listing_id")
    )


def compute_listing_metrics(listings: DataFrame) -> DataFrame:
    """Derive the ``listings_with_metrics`` columns from listings with booking and review totals."""
    avg_ratings = {
        name: safe_divide(f"{name}_sum", f"{name}_given") for name in RATINGS
    }
    metrics = aliased_columns(
        total_bookings=coalesce_zero("bookings"),
        total_revenue_usd=coalesce_zero("revenue"),
        avg_booking_value=coalesce_zero(safe_divide("revenue", "priced")),
        total_reviews=coalesce_zero("reviews"),
        avg_rating=f"coalesce({avg_ratings['rating']}, double(rating))",
        **{f"avg_{name}": coalesce_zero(avg_ratings[name]) for name in SUB_RATINGS},
    )
    return listings.select(
        "listing_id", "host_id", *LISTING_OFFER_COLUMNS, *metrics, "ingestion_date"
    )

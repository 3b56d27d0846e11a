"""Listing and host performance marts."""

from pyspark.sql import DataFrame

from staylake.functions.measures import (
    IS_CANCELLED,
    coalesce_zero,
    percentage,
    safe_divide,
    rounded_ratio,
    sum_amounts,
)
from staylake.functions.sql import literal, aliased_columns
from staylake.models.intermediate import BOOKING_METRICS, LISTING_OFFER_COLUMNS
from staylake.operators.frames import union_all
from staylake.operators.joins import count_matches, lookup
from staylake.operators.latest import latest
from staylake.schemas import AMOUNT, MEAN_RATING, RATINGS

# Host tiers from highest to lowest, with conditions on rounded average rating and superhost status.
TIERS = {
    "Elite": "avg_rating >= 4.8 AND is_superhost",
    "Top rated": "avg_rating >= 4.5",
    "Good": "avg_rating >= 4.0",
    "Needs improvement": "avg_rating > 0",
    "No reviews yet": "true",
}

_HOST_PROFILE_COLUMNS = [
    "host_id",
    "host_name",
    "host_email",
    "city",
    "country",
    "is_superhost",
    "host_since",
    "total_listings",
    "response_rate",
    "acceptance_rate",
    "is_identity_verified",
]

_BOOKING_TOTALS = {
    "bookings": "count(*)",
    "cancelled": f"count_if({IS_CANCELLED})",
    "priced": "count(total_price_usd)",
    "revenue": "sum(total_price_usd)",
}
# Sum ratings in tenths of a star, because integer sums are faster than decimal sums.
_REVIEW_TOTALS = {
    "reviews": "count(*)",
    **{f"{name}_tenths": f"sum(bigint({name} * 10))" for name in RATINGS},
    **{f"{name}_given": f"count({name})" for name in RATINGS},
}
_REVIEW_SUMS = {name: f"sum({name})" for name in _REVIEW_TOTALS}


def occupancy_rate(bookings: str, available_days: str) -> str:
    """Return a SQL expression for bookings per 100 available days (null if there are none).

    The ratio is rounded to six decimal places before scaling, so 1 in 113 gives 0.89.
    """
    return f"cast(round(try_divide({bookings}, {available_days}), 6) * 100 AS {AMOUNT})"


def performance_tier() -> str:
    """Return a CASE expression that selects a host's highest matching tier in ``TIERS``."""
    when_clauses = (
        f"WHEN {condition} THEN {literal(tier)}" for tier, condition in TIERS.items()
    )
    return f"CASE {' '.join(when_clauses)} END"


def listing_mart(listing_metrics: DataFrame, hosts: DataFrame) -> DataFrame:
    """Build the listing mart by adding host details and an occupancy rate to listing metrics."""
    host_columns = [
        "host_name",
        "is_superhost",
        "response_rate",
        "acceptance_rate",
        "host_since",
    ]
    return lookup(
        listing_metrics, hosts.select("host_id", *host_columns), "host_id"
    ).selectExpr(
        "listing_id",
        "host_id",
        *host_columns,
        *LISTING_OFFER_COLUMNS,
        *BOOKING_METRICS,
        f"{occupancy_rate('total_bookings', 'availability_365')} AS occupancy_rate",
        "total_reviews",
        *(f"avg_{name}" for name in RATINGS),
        "ingestion_date",
    )


def host_mart(hosts: DataFrame, bookings: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute host metrics and performance tiers over all bookings, including cancellations.

    Reviews are attributed to the host on their booking, so those with no matching booking are
    excluded. Bookings are aggregated map-side, and the review join shuffles only their booking and
    host IDs.
    """
    booking_totals = bookings.groupBy("host_id", "listing_id").agg(
        *aliased_columns(**_BOOKING_TOTALS)
    )
    review_totals = _join_review_totals(
        bookings.select("booking_id", "host_id"), reviews, "inner"
    )
    totals = union_all(
        [
            booking_totals,
            review_totals.groupBy("host_id").agg(*aliased_columns(**_REVIEW_SUMS)),
        ]
    )
    return _with_metrics(hosts, _compute_host_metrics(totals, weight="1"))


def host_mart_from_staging(
    hosts: DataFrame, bookings: DataFrame, reviews: DataFrame, listings: DataFrame
) -> DataFrame:
    """Build the same result as ``host_mart`` over ``enrich_bookings``, directly from staging.

    Enrichment affects this mart only through join fan-out on duplicate listing and host keys, so
    the totals are weighted by the match counts instead.
    """
    totals = count_matches(
        _aggregate_listing_totals(bookings, reviews), listings, "listing_id", "listings"
    )
    totals = count_matches(totals, hosts, "host_id", "hosts")
    return _with_metrics(
        hosts, _compute_host_metrics(totals, weight="(listings * hosts)")
    )


def deduplicated_host_mart(
    hosts: DataFrame, bookings: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Build ``host_mart`` from the latest staged row for each host, booking and review."""
    booking_columns = ["listing_id", "host_id", "total_price_usd", "booking_status"]
    return host_mart(
        latest(hosts, "host_id"),
        latest(bookings, "booking_id", booking_columns),
        latest(reviews, "review_id", ["booking_id", *RATINGS]),
    )


def _aggregate_listing_totals(bookings: DataFrame, reviews: DataFrame) -> DataFrame:
    """Aggregate booking and review totals by host and listing."""
    agg_exprs = aliased_columns(**_BOOKING_TOTALS, **_REVIEW_SUMS)
    return (
        _join_review_totals(bookings, reviews, "left")
        .groupBy("host_id", "listing_id")
        .agg(*agg_exprs)
    )


def _join_review_totals(bookings: DataFrame, reviews: DataFrame, how: str) -> DataFrame:
    """Join bookings to pre-aggregated reviews, avoiding fan-out on skewed booking IDs."""
    review_totals = reviews.groupBy("booking_id").agg(
        *aliased_columns(**_REVIEW_TOTALS)
    )
    return lookup(bookings, review_totals, "booking_id", how)


def _compute_host_metrics(listing_totals: DataFrame, weight: str) -> DataFrame:
    """Roll up listing totals into host metrics, weighting each row by ``weight``."""

    def weighted_sum(measure: str) -> str:
        return f"sum({measure} * {weight})"

    def mean_rating(name: str) -> str:
        return rounded_ratio(
            weighted_sum(f"{name}_tenths"),
            weighted_sum(f"10 * {name}_given"),
            MEAN_RATING,
        )

    metrics = aliased_columns(
        total_bookings=weighted_sum("bookings"),
        active_listings="count(listing_id)",
        total_revenue_usd=sum_amounts(f"revenue * {weight}"),
        avg_booking_value=safe_divide(weighted_sum("revenue"), weighted_sum("priced")),
        cancelled_bookings=weighted_sum("cancelled"),
        cancellation_rate_pct=percentage(
            weighted_sum("cancelled"), weighted_sum("bookings")
        ),
        total_reviews=weighted_sum("reviews"),
        **{f"avg_{name}": mean_rating(name) for name in RATINGS},
    )
    return listing_totals.groupBy("host_id").agg(*metrics)


def _with_metrics(hosts: DataFrame, metrics: DataFrame) -> DataFrame:
    """Join metrics onto host profiles, fill missing metrics with 0 and add the performance tier."""
    metric_types = {name: dtype for name, dtype in metrics.dtypes if name != "host_id"}
    fill_exprs = [
        f"cast({coalesce_zero(name)} AS {dtype}) AS {name}"
        for name, dtype in metric_types.items()
    ]
    return (
        lookup(hosts, metrics, "host_id")
        .selectExpr(*_HOST_PROFILE_COLUMNS, *fill_exprs)
        .selectExpr("*", f"{performance_tier()} AS performance_tier")
    )

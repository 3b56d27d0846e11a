"""Revenue mart: bookings, revenue and cancellations by market and check-in month.

The mart is built from additive aggregates (counts and sums), with averages and rates derived last.
These aggregates can be weighted by a listing's row count to avoid join fan-out, and they support
incremental additions and retractions in streaming jobs.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from staylake.functions.measures import (
    IS_REVENUE_GENERATING,
    format_month,
    percentage,
    rounded_ratio,
)
from staylake.functions.sql import aliased_columns
from staylake.operators.joins import count_matches, lookup
from staylake.schemas import AMOUNT, PRICE

LOCATION_COLUMNS = ["city", "country"]
MARKET_COLUMNS = [*LOCATION_COLUMNS, "room_type"]

_COUNTED_STATUSES = ("confirmed", "cancelled", "completed")
# Maps each count column to the predicate a booking must satisfy to be counted.
_COUNT_CONDITIONS = {
    "bookings": "true",
    **{status: f"booking_status = '{status}'" for status in _COUNTED_STATUSES},
    "priced": f"{IS_REVENUE_GENERATING} AND total_price_usd IS NOT NULL",
    "unpriced": f"{IS_REVENUE_GENERATING} AND total_price_usd IS NULL",
}


def aggregate_monthly_bookings(
    bookings: DataFrame, group_columns: Sequence[str], weight: str = "1"
) -> DataFrame:
    """Aggregate bookings by ``group_columns`` and check-in ``month``, weighted by ``weight``.

    Returns the total ``bookings`` count and a count per status. Revenue-generating bookings are
    also counted as ``priced`` or ``unpriced``, and their revenue is summed as ``earned``.
    """
    count_exprs = {
        name: f"sum(IF({condition}, {weight}, 0))"
        for name, condition in _COUNT_CONDITIONS.items()
    }
    revenue_expr = f"sum(IF({IS_REVENUE_GENERATING}, total_price_usd * {weight}, NULL))"
    grouped = bookings.groupBy(
        *group_columns, *aliased_columns(month="trunc(check_in, 'month')")
    )
    return grouped.agg(*aliased_columns(**count_exprs, earned=revenue_expr))


def compute_revenue_metrics(market_totals: DataFrame) -> DataFrame:
    """Derive the mart columns from aggregates with one row per market and month.

    Revenue is null only when every booking is revenue-generating and none has a valid amount.
    """
    metrics = aliased_columns(
        booking_month=format_month("month"),
        total_bookings="bookings",
        **{f"{status}_bookings": status for status in _COUNTED_STATUSES},
        total_revenue_usd=f"cast(IF(unpriced < bookings, coalesce(earned, 0), NULL) AS {AMOUNT})",
        avg_booking_value=rounded_ratio("earned", "priced", PRICE),
        cancellation_rate_pct=percentage("cancelled", "bookings"),
    )
    return market_totals.select(*MARKET_COLUMNS, *metrics)


def revenue_mart(enriched: DataFrame, listings: DataFrame) -> DataFrame:
    """Build the mart using city and room type from enriched bookings and country from listings.

    A booking counts once per matching listing row, so bookings with no match are excluded.
    """
    listing_totals = aggregate_monthly_bookings(
        enriched, ["listing_id", "city", "room_type"]
    )
    country_counts = _count_listing_rows(listings, ["country"], "country_rows")
    return _aggregate_by_market(listing_totals, country_counts, weight="country_rows")


def revenue_mart_from_staging(
    bookings: DataFrame, listings: DataFrame, hosts: DataFrame
) -> DataFrame:
    """Build the same result as ``revenue_mart`` over ``enrich_bookings``, directly from staging."""
    listing_totals = aggregate_monthly_bookings(bookings, ["listing_id", "host_id"])
    with_host_counts = count_matches(listing_totals, hosts, "host_id", "host_rows")
    offer_counts = _count_listing_rows(listings, ["city", "room_type"], "offer_rows")
    markets = offer_counts.join(
        _count_listing_rows(listings, ["country"], "country_rows"), "listing_id"
    )
    return _aggregate_by_market(
        with_host_counts, markets, weight="(host_rows * offer_rows * country_rows)"
    )


def _count_listing_rows(
    listings: DataFrame, group_columns: Sequence[str], count_column: str
) -> DataFrame:
    """Count rows by ``listing_id`` and ``group_columns``."""
    return listings.groupBy("listing_id", *group_columns).agg(
        *aliased_columns(**{count_column: "count(*)"})
    )


def _aggregate_by_market(
    listing_totals: DataFrame, markets: DataFrame, weight: str
) -> DataFrame:
    """Roll up listing totals into monthly market metrics, weighting each row by ``weight``."""
    with_markets = lookup(listing_totals, markets, "listing_id", "inner")
    agg_exprs = {
        name: f"sum({name} * {weight})" for name in (*_COUNT_CONDITIONS, "earned")
    }
    return compute_revenue_metrics(
        with_markets.groupBy(*MARKET_COLUMNS, "month").agg(
            *aliased_columns(**agg_exprs)
        )
    )

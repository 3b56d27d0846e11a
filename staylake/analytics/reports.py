"""Dashboard reports. Each takes one mart, which does not have to be materialized.

Rates are always recomputed from summed counts, never averaged. The revenue mart has one row per
market and month regardless of booking volume, so plain window functions over it are safe.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylake.functions.measures import (
    mean,
    coalesce_zero,
    percentage,
    share_pct,
    sum_amounts,
)
from staylake.functions.sql import aliased_columns
from staylake.models.revenue import MARKET_COLUMNS
from staylake.operators.ordering import rank_by_amount
from staylake.schemas import AMOUNT
from staylake.sources.folders import stored

REVENUE = "total_revenue_usd"


def rank_listings_by_revenue(listing_mart: DataFrame) -> DataFrame:
    """Rank all listings by revenue. Ties share a rank."""
    listings = listing_mart.select(
        "listing_id", "city", "room_type", REVENUE, "occupancy_rate"
    )
    listings = stored(listings)
    ranked = rank_by_amount(listings, REVENUE, "revenue_rank").select(
        "revenue_rank", *listings.columns
    )
    # Sorting by ID too avoids skew by spreading the many listings without revenue across tasks.
    return ranked.orderBy("revenue_rank", "listing_id")


def get_top_listings_per_city(listing_metrics: DataFrame, top_n: int) -> DataFrame:
    """Return each city's top listings by revenue and their share of the city total."""
    location_col = aliased_columns(place="struct(city, country)")
    listing_revenue = listing_metrics.select(
        *location_col, "listing_id", REVENUE
    ).distinct()
    city_totals = listing_revenue.groupBy("place").agg(
        *aliased_columns(_total=f"sum({REVENUE})")
    )
    # Spark optimizes the rank filter into a per-partition top-k before the shuffle.
    rank = f"row_number() OVER (PARTITION BY place ORDER BY {REVENUE} DESC, listing_id)"
    top_listings = listing_revenue.select("*", *aliased_columns(city_rank=rank)).filter(
        F.col("city_rank") <= top_n
    )
    share_col = aliased_columns(city_share_pct=share_pct(REVENUE, "_total"))
    return top_listings.join(city_totals, "place").select(
        "place.*", "city_rank", "listing_id", REVENUE, *share_col
    )


def compute_monthly_trend(revenue_mart: DataFrame) -> DataFrame:
    """Rank markets by descending revenue per month. Null months sort last, null revenue first."""
    rank = f"bigint(rank() OVER (PARTITION BY booking_month ORDER BY {REVENUE} DESC NULLS FIRST))"
    ranked = revenue_mart.select(
        "booking_month",
        *aliased_columns(month_rank=rank),
        *MARKET_COLUMNS,
        REVENUE,
        "cancellation_rate_pct",
    )
    return ranked.orderBy(F.asc_nulls_last("booking_month"), "month_rank")


def aggregate_revenue_by_city(revenue_mart: DataFrame) -> DataFrame:
    """Aggregate bookings, revenue and share of total revenue by city name."""
    city_totals = revenue_mart.groupBy("city").agg(
        *_sum_columns("total_bookings", REVENUE)
    )
    share = share_pct(REVENUE, f"sum({REVENUE}) OVER ()")
    return city_totals.select("*", *aliased_columns(revenue_share_pct=share))


def aggregate_cancellations_by_month(revenue_mart: DataFrame) -> DataFrame:
    """Compute the cancellation rate per check-in month."""
    counts = _sum_columns("total_bookings", "cancelled_bookings")
    return _with_cancellation_rate(revenue_mart.groupBy("booking_month").agg(*counts))


def compute_revenue_rollup(revenue_mart: DataFrame) -> DataFrame:
    """Compute the grand total (``depth`` 0) and subtotals by country, city and room type (3)."""
    levels = ["country", "city", "room_type"]
    measures = ["total_bookings", "cancelled_bookings", REVENUE]
    depth_col = aliased_columns(depth=f"{len(levels)} - bit_count(grouping_id())")
    subtotals = revenue_mart.rollup(levels).agg(*depth_col, *_sum_columns(*measures))
    return _with_cancellation_rate(subtotals.select("depth", *levels, *measures))


def compute_revenue_growth(revenue_mart: DataFrame) -> DataFrame:
    """Compute each city's monthly revenue, growth over the prior calendar month and YTD total."""
    year = "year(date(booking_month))"
    month = "month(date(booking_month))"
    previous_revenue = f"""max(revenue_usd) OVER (
        PARTITION BY city, country ORDER BY 12 * {year} + {month}
        RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING
    )"""
    ytd_revenue = f"sum(revenue_usd) OVER (PARTITION BY city, country, {year} ORDER BY booking_month)"
    growth_cols = aliased_columns(
        previous_revenue_usd=previous_revenue,
        growth_pct=share_pct(f"revenue_usd - {previous_revenue}", previous_revenue),
        year_to_date_usd=f"cast({ytd_revenue} AS {AMOUNT})",
    )
    return (
        revenue_mart.filter("booking_month IS NOT NULL")
        .groupBy("city", "country", "booking_month")
        .agg(*aliased_columns(revenue_usd=coalesce_zero(sum_amounts(REVENUE))))
        .select("*", *growth_cols)
    )


def compare_superhosts(host_mart: DataFrame) -> DataFrame:
    """Compare mean rating and revenue by superhost status. Hosts without any count as 0."""
    metrics = aliased_columns(
        avg_rating=mean("avg_rating"), avg_revenue_usd=mean(REVENUE), hosts="count(*)"
    )
    return host_mart.groupBy("is_superhost").agg(*metrics)


def aggregate_by_tier(host_mart: DataFrame) -> DataFrame:
    """Aggregate hosts, superhosts, bookings and revenue by performance tier."""
    counts = aliased_columns(hosts="count(*)", superhosts="count_if(is_superhost)")
    return host_mart.groupBy("performance_tier").agg(
        *counts, *_sum_columns("total_bookings", REVENUE)
    )


def compute_tier_transitions(old_mart: DataFrame, new_mart: DataFrame) -> DataFrame:
    """Summarize tier transitions between two snapshots of the deduplicated host mart."""
    old_tiers = old_mart.select(
        "host_id", *aliased_columns(old_tier="performance_tier", old_usd=REVENUE)
    )
    new_tiers = new_mart.select(
        "host_id", *aliased_columns(new_tier="performance_tier", new_usd=REVENUE)
    )
    revenue_change = sum_amounts(f"new_usd - {coalesce_zero('old_usd')}")
    return (
        new_tiers.join(old_tiers, "host_id", "left")
        .fillna({"old_tier": "Not yet listed"})
        .groupBy("old_tier", "new_tier")
        .agg(*aliased_columns(hosts="count(*)", revenue_change_usd=revenue_change))
    )


def _sum_columns(*columns: str) -> list[Column]:
    totals = {
        name: sum_amounts(name) if name == REVENUE else f"sum({name})"
        for name in columns
    }
    return aliased_columns(**totals)


def _with_cancellation_rate(totals: DataFrame) -> DataFrame:
    rate = percentage("cancelled_bookings", "total_bookings")
    return totals.select("*", *aliased_columns(cancellation_rate_pct=rate))

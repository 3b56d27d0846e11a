"""Reports and analyses computed directly from the raw tables in a source directory."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from staylake.analytics import calendar, demand, estimates, reports, stays
from staylake.analytics.accounts import group_linked_accounts
from staylake.learning.forecast import find_last_full_month
from staylake.models.catalog import read_deduplicated_hosts, read_models
from staylake.models.revenue import LOCATION_COLUMNS
from staylake.models.staging import read_latest, read_staged, stage_bookings
from staylake.schemas import BOOKINGS, HOSTS, LISTINGS
from staylake.sources.folders import Scratch
from staylake.sources.raw import read_archive, read_feed, read_raw
from staylake.sources.warehouse import store

BASELINE_BUILD_DATE = date(2024, 10, 1)
PACE_DAYS = (180, 120, 90, 60, 30, 14, 7, 0)


def _read_current_stays(
    spark: SparkSession, source: str, extra_cols: Sequence[str] = ()
) -> DataFrame:
    return stays.get_current_stays(read_staged(spark, source, BOOKINGS), extra_cols)


def report_listings_by_revenue(spark: SparkSession, source: str) -> DataFrame:
    """Rank all listings by revenue, including city, room type and occupancy rate."""
    return reports.rank_listings_by_revenue(read_models(spark, source)["mart_listings"])


def report_best_listings_per_city(
    spark: SparkSession, source: str, top: int = 3
) -> DataFrame:
    """Report each city's top listings by revenue and their share of the city total."""
    metrics = read_models(spark, source)["int_listings_with_metrics"]
    return reports.get_top_listings_per_city(metrics, top)


def report_monthly_trend(spark: SparkSession, source: str) -> DataFrame:
    """Report monthly revenue and cancellation rate, with the highest-revenue markets first."""
    return reports.compute_monthly_trend(read_models(spark, source)["mart_revenue"])


def report_revenue_by_city(spark: SparkSession, source: str) -> DataFrame:
    """Report bookings, revenue and revenue share per city."""
    return reports.aggregate_revenue_by_city(read_models(spark, source)["mart_revenue"])


def report_cancellation_by_month(spark: SparkSession, source: str) -> DataFrame:
    """Report the cancellation rate per check-in month."""
    return reports.aggregate_cancellations_by_month(
        read_models(spark, source)["mart_revenue"]
    )


def report_revenue_drilldown(spark: SparkSession, source: str) -> DataFrame:
    """Report the grand total and drill-down subtotals by country, city and room type."""
    return reports.compute_revenue_rollup(read_models(spark, source)["mart_revenue"])


def report_revenue_growth(spark: SparkSession, source: str) -> DataFrame:
    """Report month-over-month growth and year-to-date revenue per city."""
    return reports.compute_revenue_growth(read_models(spark, source)["mart_revenue"])


def report_superhost(spark: SparkSession, source: str) -> DataFrame:
    """Compare superhosts with other hosts on rating and revenue."""
    return reports.compare_superhosts(
        read_models(spark, source)["mart_host_performance"]
    )


def report_host_tiers(spark: SparkSession, source: str) -> DataFrame:
    """Report hosts, bookings and revenue per performance tier."""
    return reports.aggregate_by_tier(
        read_models(spark, source)["mart_host_performance"]
    )


def host_tier_moves(
    spark: SparkSession, source: str, since: date = BASELINE_BUILD_DATE
) -> DataFrame:
    """Summarize host transitions between performance tiers since an earlier build."""
    old_mart = read_deduplicated_hosts(spark, source, until=since)
    return reports.compute_tier_transitions(
        old_mart, read_deduplicated_hosts(spark, source)
    )


def nightly_occupancy(spark: SparkSession, source: str) -> DataFrame:
    """Compute monthly occupancy per listing in nights, with revenue prorated by night."""
    return stays.compute_monthly_occupancy(_read_current_stays(spark, source))


def audit_overlapping_stays(spark: SparkSession, source: str) -> DataFrame:
    """Find double bookings: stays that share a night with another stay at the same listing."""
    return stays.overlapping_stays(_read_current_stays(spark, source))


def city_yield(spark: SparkSession, source: str) -> DataFrame:
    """Compute occupancy and revenue per booked and per listed night for each city and month."""
    listings = read_latest(spark, source, LISTINGS)
    return stays.compute_market_yield(_read_current_stays(spark, source), listings)


def calendar_occupancy(spark: SparkSession, source: str) -> DataFrame:
    """Compute occupancy of available nights and calendar mismatches per listing and month."""
    monthly_calendar = calendar.aggregate_calendar_by_month(
        calendar.read_calendar(spark, source)
    )
    return calendar.compute_available_night_occupancy(
        monthly_calendar,
        stays.aggregate_stays_by_month(_read_current_stays(spark, source)),
    )


def city_seasons(spark: SparkSession, source: str) -> DataFrame:
    """Compute each city's detrended seasonal index from archived and current bookings."""
    current_bookings = read_raw(spark, source, BOOKINGS)
    bookings = stage_bookings(
        read_archive(spark, source, BOOKINGS).union(current_bookings)
    )
    listings = read_latest(spark, source, LISTINGS, LOCATION_COLUMNS)
    return demand.compute_seasonal_index(
        stays.get_current_stays(bookings),
        listings,
        find_last_full_month(current_bookings),
    )


def vacancy_gaps(spark: SparkSession, source: str) -> DataFrame:
    """Find vacancy gaps between stays and flag those shorter than the listing's minimum stay."""
    listings = read_latest(spark, source, LISTINGS, ["min_nights"])
    return stays.find_gaps_between_stays(_read_current_stays(spark, source), listings)


def booking_pace(
    spark: SparkSession, source: str, days_ahead: Sequence[int] = PACE_DAYS
) -> DataFrame:
    """Compute cumulative bookings per city and month at each cutoff before the month starts."""
    listings = read_latest(spark, source, LISTINGS, LOCATION_COLUMNS)
    return demand.compute_booking_pace(
        _read_current_stays(spark, source, ["created_at"]), listings, days_ahead
    )


def guest_retention(spark: SparkSession, source: str) -> DataFrame:
    """Compute monthly retention for each cohort of first-time guests."""
    return demand.compute_cohort_retention(
        _read_current_stays(spark, source, ["guest_id"])
    )


def booking_status_changes(spark: SparkSession, source: str) -> DataFrame:
    """Summarize status transitions between booking versions and how long they take."""
    return demand.summarize_status_transitions(read_staged(spark, source, BOOKINGS))


def approx_active_listings(spark: SparkSession, source: str) -> DataFrame:
    """Estimate distinct booked listings and guests per host."""
    return estimates.estimate_host_activity(read_staged(spark, source, BOOKINGS))


def approx_guest_reach(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Store a guest sketch per city and month, then estimate distinct guests from the sketches."""
    listings = read_latest(spark, source, LISTINGS, ["city"])
    sketches = estimates.guest_summaries(read_staged(spark, source, BOOKINGS), listings)
    stored_sketches = store(
        "guest_summaries", sketches, warehouse=warehouse, layer="gold"
    )
    return estimates.estimate_distinct_guests(stored_sketches)


def approx_booking_value_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the median and upper quantiles of booking value per city and room type."""
    booking_cols = ["listing_id", "total_price_usd", "booking_status"]
    bookings = read_latest(spark, source, BOOKINGS, booking_cols)
    listings = read_latest(spark, source, LISTINGS, ["city", "room_type"])
    return estimates.estimate_booking_value_quantiles(bookings, listings)


def link_host_accounts(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Group and store host accounts linked by shared email addresses or listing transfers."""
    hosts = read_staged(spark, source, HOSTS)
    listing_versions = read_feed(spark, source, LISTINGS)
    with Scratch(spark) as scratch:
        groups = group_linked_accounts(hosts, listing_versions, scratch)
        return store("host_account_groups", groups, warehouse=warehouse)

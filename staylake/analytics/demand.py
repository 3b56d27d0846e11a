"""Demand analytics: booking pace, cohort retention, seasonality and status transitions."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from staylake.functions.measures import (
    format_month,
    coalesce_zero,
    share_pct,
    sum_amounts,
)
from staylake.functions.sql import listed, literal, aliased_columns
from staylake.models.revenue import LOCATION_COLUMNS
from staylake.operators.frames import union_all
from staylake.operators.intervals import explode_months
from staylake.operators.joins import lookup
from staylake.operators.latest import RECENCY_COLUMNS, get_ordering_columns
from staylake.operators.ordering import with_previous
from staylake.sources.folders import stored


def compute_booking_pace(
    stays: DataFrame, listings: DataFrame, days_ahead: Sequence[int]
) -> DataFrame:
    """Compute stays and revenue booked per city and month, ``days_ahead`` days before it starts.

    Stays require ``created_at`` and are attributed to their check-in month. ``listings`` must have
    one row per ID. All cutoffs are aggregated in a single pass to avoid duplicating stay rows.
    """

    def build_cutoff_metrics(days: int) -> str:
        is_booked_by_cutoff = f"created_at <= _month - {days}"
        revenue = coalesce_zero(
            sum_amounts(f"IF({is_booked_by_cutoff}, total_price_usd, NULL)")
        )
        return f"""struct(
            {days} AS days_ahead,
            count_if({is_booked_by_cutoff}) AS stays,
            {revenue} AS revenue_usd,
            {share_pct(revenue, "sum(total_price_usd)")} AS revenue_share_pct
        )"""

    pace_points = f"array({listed(map(build_cutoff_metrics, days_ahead))})"
    return (
        lookup(
            stays,
            listings.select("listing_id", *LOCATION_COLUMNS),
            "listing_id",
            "inner",
        )
        .select("*", *aliased_columns(_month="trunc(check_in, 'month')"))
        .groupBy(*LOCATION_COLUMNS, "_month")
        .agg(*aliased_columns(stay_month=format_month("_month"), _points=pace_points))
        .selectExpr(*LOCATION_COLUMNS, "stay_month", "inline(_points)")
    )


def compute_cohort_retention(stays: DataFrame) -> DataFrame:
    """Compute monthly guest retention, with cohorts defined by the month of the first stay.

    Each cohort has a row for every month through the latest check-in month overall, zero-filled
    when inactive. Stays require ``guest_id``. They are pre-aggregated by guest and month, so both
    windows have one row per month in each partition, even for a corporate account.
    """
    guest_months = (
        stays.filter("guest_id IS NOT NULL")
        .groupBy("guest_id", *aliased_columns(_month="trunc(check_in, 'month')"))
        .agg(*aliased_columns(stays="count(*)", revenue_usd="sum(total_price_usd)"))
        .select(
            "*",
            *aliased_columns(
                guests="1L", _first="min(_month) OVER (PARTITION BY guest_id)"
            ),
        )
    )
    cohort_keys = aliased_columns(
        cohort_month=format_month("_first"),
        months_since="int(months_between(_month, _first))",
    )
    metrics = aliased_columns(
        guests=coalesce_zero("sum(guests)"),
        stays=coalesce_zero("sum(stays)"),
        revenue_usd=coalesce_zero(sum_amounts("revenue_usd")),
    )
    totals = stored(guest_months.groupBy("_first", "_month").agg(*metrics))
    (last_month,) = totals.selectExpr("max(_month)").first()
    month_col = aliased_columns(
        _month=explode_months("_first", f"date({literal(last_month)})")
    )
    month_spine = totals.filter("_month = _first").select("_first", *month_col)
    cohort_size = "max(guests) OVER (PARTITION BY cohort_month)"
    retention_col = aliased_columns(retention_pct=share_pct("guests", cohort_size))
    return (
        union_all([totals, month_spine])
        .groupBy(cohort_keys)
        .agg(*metrics)
        .select("*", *retention_col)
    )


def compute_seasonal_index(
    stays: DataFrame, listings: DataFrame, last_month: date | None
) -> DataFrame:
    """Compute check-ins per city and calendar month as a percentage of an average month.

    Counts are detrended with a centered 12-month moving average, so a month is only included if
    it has six months on either side between the city's first stay and ``last_month``.
    ``listings`` must have one row per ID. Each city's window partition has one row per month.
    """
    last_month_expr = f"date({literal(last_month)})"
    monthly_counts = stored(
        lookup(
            stays,
            listings.select("listing_id", *LOCATION_COLUMNS),
            "listing_id",
            "inner",
        )
        .groupBy(*LOCATION_COLUMNS, *aliased_columns(_month="trunc(check_in, 'month')"))
        .agg(*aliased_columns(stays="count(*)"))
        .filter(f"_month <= {last_month_expr}")
    )
    month_spine = monthly_counts.groupBy(LOCATION_COLUMNS).agg(
        *aliased_columns(_first="min(_month)")
    )
    month_spine = month_spine.select(
        *LOCATION_COLUMNS,
        *aliased_columns(_month=explode_months("_first", last_month_expr), stays="0L"),
    )

    def over_centered_window(agg_expr: str, radius: int) -> str:
        frame = f"ROWS BETWEEN {radius} PRECEDING AND {radius} FOLLOWING"
        return f"{agg_expr} OVER (PARTITION BY {listed(LOCATION_COLUMNS)} ORDER BY _month {frame})"

    trend_cols = aliased_columns(
        _usual=f"({over_centered_window('sum(stays)', 5)} + {over_centered_window('sum(stays)', 6)}) / 24",
        _months=over_centered_window("count(*)", 6),
    )
    metrics = aliased_columns(
        years="count(*)",
        stays="sum(stays)",
        season_pct=share_pct("sum(stays)", "sum(_usual)"),
    )
    return (
        monthly_counts.union(month_spine)
        .groupBy(*LOCATION_COLUMNS, "_month")
        .agg(*aliased_columns(stays="sum(stays)"))
        .select("*", *trend_cols)
        .filter("_months = 13")
        .groupBy(*LOCATION_COLUMNS, *aliased_columns(calendar_month="month(_month)"))
        .agg(*metrics)
    )


def summarize_status_transitions(bookings: DataFrame) -> DataFrame:
    """Count status transitions between consecutive booking versions and average the days taken."""
    valid_bookings = bookings.filter(
        "booking_status IS NOT NULL AND ingestion_date IS NOT NULL"
    )
    # Few bookings have multiple versions, and only those need to be sorted.
    multi_version_ids = bookings.groupBy("booking_id").count().filter("count > 1")
    versions = lookup(
        valid_bookings, multi_version_ids, "booking_id", "left_semi"
    ).distinct()
    order_cols = get_ordering_columns(bookings.columns, "booking_id")
    lag_cols = ["booking_status", "ingestion_date"]
    metrics = aliased_columns(
        changes="count(*)",
        bookings="count(DISTINCT booking_id)",
        avg_days="avg(datediff(ingestion_date, previous.ingestion_date))",
    )
    return (
        with_previous(
            versions, "booking_id", order_cols, len(RECENCY_COLUMNS), lag_cols
        )
        .filter("previous.booking_status != booking_status")
        .groupBy(
            aliased_columns(
                from_status="previous.booking_status", to_status="booking_status"
            )
        )
        .agg(*metrics)
    )

"""Forecast revenue and cancellations per city and check-in month.

City-level series are noisy, so the forecast is top-down. The market forecast follows last year's
seasonality or, with less history, a damped booking trend. It is blended with a pickup forecast:
a month's bookings to date, divided by the share typically received at that lead time. Each listing
is allocated a market share based on its revenue since its first booking, so new listings get full
weight immediately. A city's forecast is the sum of its listings' allocations, floored at its booked
revenue. Only monthly market aggregates are collected to the driver.

Months are indexed from the last full month: 0 is that month, -1 the previous and 1 the next.
"""

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.functions.measures import (
    format_month,
    coalesce_zero,
    safe_divide,
    share_pct,
    sum_amounts,
)
from staylake.functions.sql import listed, literal, aliased_columns
from staylake.models.revenue import LOCATION_COLUMNS, aggregate_monthly_bookings
from staylake.operators.frames import union_all
from staylake.operators.joins import lookup
from staylake.schemas import AMOUNT, PERCENT

# Fraction of the market trend retained for each additional month ahead.
_DAMPING = 0.7
# Monthly exponential decay applied when weighting history for market shares and rates.
_DECAY_FACTOR = 0.9
# Prior weight, in bookings, for shrinking a city's cancellation rate towards the market rate.
_PRIOR_BOOKINGS = 200
# Number of past months used to estimate the pickup.
_PICKUP_MONTHS = 3
# Typical share of bookings received at which the pickup and trend forecasts get equal weight.
_UNIFORM_SHARE = 0.05
# Arrival months with less than this fraction of the peak month's row count are outliers.
_OUTLIER_SHARE = 0.02


def aggregate_monthly_listing_revenue(
    bookings: DataFrame, listings: DataFrame
) -> DataFrame:
    """Aggregate revenue by listing and check-in month. Inputs must have unique IDs."""
    monthly_df = aggregate_monthly_bookings(
        bookings.filter("check_in IS NOT NULL"), ["listing_id"]
    )
    return lookup(
        monthly_df,
        listings.select("listing_id", *LOCATION_COLUMNS),
        "listing_id",
        "inner",
    )


def find_last_full_month(deliveries: DataFrame) -> date | None:
    """Return the first day of the last complete month by arrival time, ignoring outlier arrivals."""
    agg_cols = aliased_columns(rows="count(*)", last="date(max(arrived_at))")
    monthly_stats = (
        deliveries.groupBy(F.trunc("arrived_at", "month")).agg(*agg_cols).collect()
    )
    if not monthly_stats:
        return None
    min_rows = _OUTLIER_SHARE * max(month.rows for month in monthly_stats)
    next_day = max(
        month.last for month in monthly_stats if month.rows >= min_rows
    ) + timedelta(days=1)
    return (next_day.replace(day=1) - timedelta(days=1)).replace(day=1)


def known_shares(
    deliveries: DataFrame, last_month: date | None, months: int
) -> dict[int, float]:
    """Estimate the share of bookings typically received by each lead time from 0 to ``months``.

    Past months with no bookings at a given lead time are excluded from its average, because
    ingestion may not have started yet.
    """
    with_month_df = deliveries.select(
        "*", *aliased_columns(month="trunc(check_in, 'month')")
    )
    share_exprs = {
        f"known_{month_idx}": f"avg(int(months_between(month, known_in) >= {month_idx}))"
        for month_idx in range(months + 1)
    }
    avg_shares_df = (
        _with_month_index(with_month_df, last_month)
        .filter(f"at BETWEEN -{_PICKUP_MONTHS} AND -1")
        .groupBy("booking_id", "month", "at")
        .agg(*aliased_columns(known_in="trunc(min(arrived_at), 'month')"))
        .groupBy("at")
        .agg(*aliased_columns(**share_exprs))
        .selectExpr(*(f"avg(nullif({name}, 0))" for name in share_exprs))
    )
    return {
        month_idx: share
        for month_idx, share in enumerate(avg_shares_df.first())
        if share
    }


def forecast_market_revenue(
    revenue: Mapping[int, float], bookings: Mapping[int, float], months: int
) -> list[float]:
    """Forecast monthly market revenue from last year's seasonality, falling back to a damped trend."""
    trend = 1 - bookings[-1] / bookings[0] if bookings.keys() >= {0, -1} else 0.0

    def growth_factor(horizon: int) -> float:
        if revenue.get(-12, 0) > 0 and horizon <= 12 and horizon - 12 in revenue:
            return revenue[horizon - 12] / revenue[-12]
        return 1 + trend * sum(_DAMPING**step for step in range(1, horizon + 1))

    return [
        max(revenue.get(0, 0), 0) * max(growth_factor(horizon), 0.0)
        for horizon in range(1, months + 1)
    ]


def forecast_market_with_pickup(
    revenue: Mapping[int, float],
    bookings: Mapping[int, float],
    months: int,
    shares: Mapping[int, float],
) -> list[float]:
    """Scale up incomplete months, then blend ``forecast_market_revenue`` with the pickup forecast."""
    revenue = {
        month_idx: amount / shares.get(month_idx, 1)
        for month_idx, amount in revenue.items()
    }
    bookings = {
        month_idx: count / shares.get(month_idx, 1)
        for month_idx, count in bookings.items()
    }
    revenue_per_booking = revenue[0] / bookings[0] if 0 in bookings else 0.0

    def blend_with_pickup(month_idx: int, base_forecast: float) -> float:
        weight = shares.get(month_idx, 0) / (shares.get(month_idx, 0) + _UNIFORM_SHARE)
        return (
            weight * bookings.get(month_idx, 0) * revenue_per_booking
            + (1 - weight) * base_forecast
        )

    return [
        blend_with_pickup(*month)
        for month in enumerate(forecast_market_revenue(revenue, bookings, months), 1)
    ]


def forecast_by_city(
    history_df: DataFrame,
    last_month: date | None,
    months: int,
    shares: Mapping[int, float] | None = None,
    cancelled_shares: Mapping[int, float] | None = None,
) -> DataFrame:
    """Forecast revenue and cancellation rate per city for each of the ``months`` after ``last_month``.

    ``history_df`` is the materialized output of ``aggregate_monthly_listing_revenue``. Pickup is
    only applied if ``shares`` (from ``known_shares``) is given. With ``cancelled_shares``, the
    portion of a month's cancellation rate typically observed by now is adjusted towards the actual
    cancellations to date.
    """
    series_df = _with_month_index(history_df, last_month).filter(f"at <= {months}")
    market_rows = _aggregate_market_series(series_df).filter("at >= -12").collect()
    revenue, bookings = (
        {row.at: row[name] for row in market_rows} for name in ("earned", "bookings")
    )
    market_forecast = forecast_market_with_pickup(
        revenue, bookings, months, shares or {}
    )
    booked_revenue = coalesce_zero("booked[position]")
    bookings_per_dollar = bookings[0] / revenue[0] if revenue.get(0, 0) > 0 else 0.0
    expected_bookings = (
        f"greatest(share * market * {literal(bookings_per_dollar)}, known[position], 0)"
    )
    cancellation_curve = [
        float((cancelled_shares or {}).get(month_idx, 0))
        for month_idx in range(1, months + 1)
    ]
    expected_cancellations = f"rate * nullif({literal(cancellation_curve)}[position], 0) * {expected_bookings}"
    rate_adjustment = f"({coalesce_zero('called_off[position]')} - {expected_cancellations}) / ({expected_bookings} + {_PRIOR_BOOKINGS})"
    adjusted_rate = f"least(greatest(rate + {coalesce_zero(rate_adjustment)}, 0), 1)"
    forecast_cols = aliased_columns(
        forecast_month=format_month(f"add_months({literal(last_month)}, position + 1)"),
        months_ahead="position + 1",
        booked_revenue_usd=f"cast({booked_revenue} AS {AMOUNT})",
        forecast_revenue_usd=f"cast(greatest(share * market, {booked_revenue}, 0) AS {AMOUNT})",
        forecast_cancellation_rate_pct=f"cast({adjusted_rate} * 100 AS {PERCENT})",
    )
    return (
        _aggregate_city_metrics(series_df, months)
        .selectExpr(
            "*", f"posexplode({literal(market_forecast)}) AS (position, market)"
        )
        .select(*LOCATION_COLUMNS, *forecast_cols)
    )


def evaluate_forecast(
    forecast_df: DataFrame, history_df: DataFrame, last_month: date, months: int
) -> DataFrame:
    """Compare a past forecast with the actuals in ``history_df``, returning monthly totals and errors.

    The error is the sum of absolute city-level errors as a percentage of actual revenue (WAPE).
    The naive baseline repeats each city's revenue from ``last_month``.
    """
    actuals_df = _with_month_index(history_df, last_month)
    horizons_expr = f"explode(sequence(1, {months}))"
    comparison_dfs = [
        forecast_df.select(
            *LOCATION_COLUMNS,
            "months_ahead",
            *aliased_columns(expected="forecast_revenue_usd"),
        ),
        actuals_df.select(
            *LOCATION_COLUMNS, *aliased_columns(months_ahead="at", actual="earned")
        ),
        actuals_df.filter("at = 0").select(
            *LOCATION_COLUMNS,
            *aliased_columns(months_ahead=horizons_expr, naive="earned"),
        ),
    ]
    total_exprs = {
        name: coalesce_zero(sum_amounts(name))
        for name in ("expected", "actual", "naive")
    }
    metric_cols = aliased_columns(
        forecast_revenue_usd=sum_amounts("expected"),
        actual_revenue_usd=sum_amounts("actual"),
        error_pct=share_pct("sum(abs(expected - actual))", "sum(actual)"),
        naive_error_pct=share_pct("sum(abs(naive - actual))", "sum(actual)"),
    )
    return (
        union_all(comparison_dfs)
        .filter(f"months_ahead BETWEEN 1 AND {months}")
        .groupBy(*LOCATION_COLUMNS, "months_ahead")
        .agg(*aliased_columns(**total_exprs))
        .groupBy("months_ahead")
        .agg(*metric_cols)
    )


def _with_month_index(df: DataFrame, last_month: date | None) -> DataFrame:
    """Add ``at``, the index of each row's ``month`` relative to ``last_month``."""
    return df.select(
        "*", *aliased_columns(at=f"int(months_between(month, {literal(last_month)}))")
    )


def _aggregate_market_series(series_df: DataFrame) -> DataFrame:
    """Aggregate market-wide revenue and bookings by month."""
    agg_cols = aliased_columns(
        earned=coalesce_zero("double(sum(earned))"), bookings="sum(bookings)"
    )
    return series_df.groupBy("at").agg(*agg_cols)


def _aggregate_city_metrics(series_df: DataFrame, months: int) -> DataFrame:
    """Compute each city's market ``share``, cancellation ``rate`` and on-the-books totals.

    The totals are arrays with one element per forecast month: revenue (``booked``), booking count
    (``known``) and cancellation count (``called_off``).
    """
    decay_weight = f"IF(at <= 0, pow({_DECAY_FACTOR}, -at), NULL)"
    measures = ("earned", "cancelled", "bookings")
    weighted_sums = {
        name: coalesce_zero(f"sum({name} * {decay_weight})") for name in measures
    }
    measures_by_alias = dict(zip(("booked", "called_off", "known"), measures))
    horizons = range(1, months + 1)
    future_sums = {
        f"{alias}_{horizon}": f"sum(IF(at = {horizon}, {measure}, NULL))"
        for alias, measure in measures_by_alias.items()
        for horizon in horizons
    }
    listings_df = series_df.groupBy("listing_id", *LOCATION_COLUMNS).agg(
        *aliased_columns(since="min(at)", **weighted_sums, **future_sums)
    )
    # Decay-weighted revenue of an average listing since each month. One row per month, so safe to broadcast.
    avg_revenue_df = (
        _aggregate_market_series(series_df)
        .join(listings_df.groupBy(aliased_columns(at="since")).count(), "at", "left")
        .select(
            "at",
            *aliased_columns(
                _weighted=f"{decay_weight} * earned / sum(count) OVER (ORDER BY at)"
            ),
        )
        .select(
            aliased_columns(
                since="at", average="sum(_weighted) OVER (ORDER BY at DESC)"
            )
        )
    )
    relative_revenue = f"sum({safe_divide('earned', 'average')})"
    market_rate = coalesce_zero(
        safe_divide("sum(sum(cancelled)) OVER ()", "sum(sum(bookings)) OVER ()")
    )
    prior_weight = _PRIOR_BOOKINGS
    metric_cols = aliased_columns(
        share=safe_divide(relative_revenue, f"sum({relative_revenue}) OVER ()"),
        rate=f"(sum(cancelled) + {prior_weight} * {market_rate}) / (sum(bookings) + {prior_weight})",
        **{
            alias: f"array({listed(f'sum({alias}_{horizon})' for horizon in horizons)})"
            for alias in measures_by_alias
        },
    )
    return (
        listings_df.join(F.broadcast(avg_revenue_df), "since", "left")
        .groupBy(LOCATION_COLUMNS)
        .agg(*metric_cols)
    )

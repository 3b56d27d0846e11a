"""Date interval analysis of each listing's bookings: occupancy, overlaps and gaps."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from staylake.functions.measures import (
    IS_REVENUE_GENERATING,
    format_month,
    coalesce_zero,
    safe_divide,
    share_pct,
)
from staylake.functions.sql import listed, literal, aliased_columns
from staylake.models.revenue import LOCATION_COLUMNS
from staylake.operators.frames import union_all
from staylake.operators.intervals import explode_months
from staylake.operators.joins import lookup
from staylake.operators.latest import latest
from staylake.sources.folders import stored

_STAY_COLUMNS = ["listing_id", "check_in", "check_out"]


def get_current_stays(bookings: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
    """Return staged bookings whose latest version generates revenue and spans at least one night.

    The result has the booking ID, listing ID, dates, amount and status, plus ``extra_cols``.
    """
    latest_bookings = latest(
        bookings,
        "booking_id",
        [*_STAY_COLUMNS, "total_price_usd", "booking_status", *extra_cols],
    )
    return latest_bookings.filter(f"{IS_REVENUE_GENERATING} AND check_out > check_in")


def aggregate_stays_by_month(stays: DataFrame) -> DataFrame:
    """Aggregate stay count, ``_nights`` bitmask and prorated revenue by listing and ``_month``.

    Each stay is exploded to one row per month rather than per night. Combining the bitmasks with
    a bitwise OR counts each night once, even when stays overlap.
    """
    segment_cols = aliased_columns(
        _first="datediff(greatest(check_in, _month), _month)",
        _end="datediff(least(check_out, add_months(_month, 1)), _month)",
        _per_night=safe_divide(
            coalesce_zero("total_price_usd"), "datediff(check_out, check_in)"
        ),
    )
    metrics = aliased_columns(
        stays="count(*)",
        _nights="bit_or(shiftleft(1L, _end) - shiftleft(1L, _first))",
        _first_night="date_add(_month, min(_first))",
        earned_usd="sum(_per_night * (_end - _first))",
    )
    return (
        stays.select(
            "*", *aliased_columns(_month=explode_months("check_in", "check_out - 1"))
        )
        .select("*", *segment_cols)
        .groupBy("listing_id", "_month")
        .agg(*metrics)
    )


def compute_monthly_occupancy(stays: DataFrame) -> DataFrame:
    """Compute booked nights and occupancy per listing and month, prorating revenue by night."""
    booked_nights = "bit_count(_nights)"
    metrics = aliased_columns(
        booked_nights=booked_nights,
        occupancy_pct=share_pct(booked_nights, "day(last_day(_month))"),
    )
    month_col = aliased_columns(stay_month=format_month("_month"))
    return aggregate_stays_by_month(stays).select(
        "listing_id", *month_col, "stays", *metrics, "earned_usd"
    )


def compute_market_yield(stays: DataFrame, listings: DataFrame) -> DataFrame:
    """Compute listed and booked nights, and revenue per night of each, by city and month.

    Each city has a row for every month in which it has listings, between the first and last stay
    overall. ``listings`` must have one row per ID. A listing is available every night from its
    creation or first stay, whichever is earlier, or always if its creation date is null. Supply
    is a running total of new listings, which avoids cross joining listings with months.
    """
    totals = stored(
        _build_city_month_metrics(aggregate_stays_by_month(stays), listings)
    )
    bounds = totals.filter("stays > 0").selectExpr("min(_month)", "max(_month)").first()
    first_month, last_month = (f"date({literal(month)})" for month in bounds)
    month_spine = (
        totals.select(LOCATION_COLUMNS)
        .distinct()
        .select("*", *aliased_columns(_month=explode_months(first_month, last_month)))
    )
    cumulative_listings = f"sum(_new) OVER (PARTITION BY {listed(LOCATION_COLUMNS)} ORDER BY _month NULLS FIRST)"
    supply_cols = aliased_columns(
        stay_month=format_month("_month"),
        listings=cumulative_listings,
        listed_nights=f"({cumulative_listings} - _new) * day(last_day(_month)) + _new_nights",
    )
    yield_cols = aliased_columns(
        occupancy_pct=share_pct("booked_nights", "listed_nights"),
        usd_per_booked_night=safe_divide("earned_usd", "booked_nights"),
        usd_per_listed_night=safe_divide("earned_usd", "listed_nights"),
    )
    return (
        _sum_by_city_month(union_all([totals, month_spine]))
        .select(
            *LOCATION_COLUMNS,
            "_month",
            *supply_cols,
            "stays",
            "booked_nights",
            "earned_usd",
        )
        .filter(f"listings > 0 AND _month BETWEEN {first_month} AND {last_month}")
        .select("*", *yield_cols)
        .drop("_month")
    )


def _build_city_month_metrics(
    monthly_stays: DataFrame, listings: DataFrame
) -> DataFrame:
    """Aggregate stays, new listings (``_new``) and their listed nights by city and month."""
    month_struct = (
        "struct(_month, stays, bit_count(_nights) AS booked_nights, earned_usd)"
    )
    demand_cols = aliased_columns(
        _months=f"collect_list({month_struct})", _first_night="min(_first_night)"
    )
    listed_from = "IF(created_at IS NULL, NULL, least(created_at, _first_night))"
    new_listing_struct = f"struct(trunc({listed_from}, 'month') AS _month, 0L stays, 0 booked_nights, 0D earned_usd)"
    supply_cols = aliased_columns(
        _new="int(stays = 0)",
        _new_nights=f"IF(stays = 0, datediff(last_day({listed_from}), {listed_from}) + 1, 0)",
    )
    joined = listings.join(
        monthly_stays.groupBy("listing_id").agg(*demand_cols), "listing_id", "left"
    )
    listing_months = joined.selectExpr(
        "*", f"inline(array_append(coalesce(_months, array()), {new_listing_struct}))"
    )
    return _sum_by_city_month(listing_months.select("*", *supply_cols))


def _sum_by_city_month(df: DataFrame) -> DataFrame:
    measures = ("stays", "booked_nights", "earned_usd", "_new", "_new_nights")
    sums = {name: coalesce_zero(f"sum({name})") for name in measures}
    return df.groupBy(*LOCATION_COLUMNS, "_month").agg(*aliased_columns(**sums))


def overlapping_stays(stays: DataFrame) -> DataFrame:
    """Return stays that overlap others at the same listing, with their overlap counts.

    Uses a sweep line to avoid a pairwise self-join. The count is the difference of two running
    totals: stays that start before this one ends, minus those that have ended when it starts.
    Stays with identical dates are pre-aggregated, so the size of a listing's window partition
    depends on its distinct date ranges rather than its booking volume.
    """
    # Check-outs sort before check-ins, so a same-day turnover does not count as an overlap.
    running_window = "OVER (PARTITION BY listing_id ORDER BY _day, _arrives)"
    cumulative_check_ins = f"sum(IF(_arrives, count, 0)) {running_window}"
    cumulative_check_outs = f"sum(IF(_arrives, 0, count)) {running_window}"
    overlaps = (
        stays.groupBy(_STAY_COLUMNS)
        .count()
        .selectExpr(
            "*", "stack(2, check_in, true, check_out, false) AS (_day, _arrives)"
        )
        .select(
            "*",
            *aliased_columns(
                _share=f"IF(_arrives, -{cumulative_check_outs}, {cumulative_check_ins})"
            ),
        )
        .groupBy(_STAY_COLUMNS)
        .agg(*aliased_columns(overlapping_stays="sum(_share) - 1"))
        .filter("overlapping_stays > 0")
    )
    return lookup(stays, overlaps, _STAY_COLUMNS, "inner").select(
        "booking_id", *_STAY_COLUMNS, "overlapping_stays"
    )


def find_gaps_between_stays(stays: DataFrame, listings: DataFrame) -> DataFrame:
    """Find vacancy gaps between stays at each listing. ``listings`` must have one row per ID.

    ``is_unsellable`` flags gaps shorter than the listing's minimum stay. Stays are pre-aggregated
    by check-in date, so a listing's window partition has at most one row per day.
    """
    max_previous_check_out = """max(max(check_out)) OVER (
        PARTITION BY listing_id ORDER BY check_in ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )"""
    gap_cols = aliased_columns(
        vacant_until="check_in", vacant_nights="datediff(check_in, vacant_from)"
    )
    return (
        stays.groupBy("listing_id", "check_in")
        .agg(*aliased_columns(vacant_from=max_previous_check_out))
        .filter("vacant_from < check_in")
        .select("listing_id", "vacant_from", *gap_cols)
        .join(listings.select("listing_id", "min_nights"), "listing_id", "left")
        .selectExpr("*", "vacant_nights < min_nights AS is_unsellable")
    )

"""Nightly availability from host calendars, reconciled against bookings."""

from pyspark.sql import DataFrame, SparkSession

from staylake.functions.conversions import parse_date
from staylake.functions.measures import (
    format_month,
    coalesce_zero,
    safe_divide,
    share_pct,
)
from staylake.functions.sql import listed, literal, aliased_columns
from staylake.operators.latest import RECENCY_COLUMNS
from staylake.sources.raw import table_location

CALENDAR_SCHEMA = "listing_id string, night string, state string, ingestion_date string, arrived_at timestamp_ntz"
NIGHT_STATES = ("open", "blocked", "booked")

_PADDING = literal(" \t")


def read_calendar(spark: SparkSession, source: str) -> DataFrame:
    """Read every version of each listing's nightly calendar records as unparsed strings."""
    return spark.read.schema(CALENDAR_SCHEMA).parquet(
        table_location(source, "listing_calendar")
    )


def aggregate_calendar_by_month(raw_calendar: DataFrame) -> DataFrame:
    """Build a bitmask of nights for each of ``NIGHT_STATES``, per listing and ``_month``.

    Each night takes the state of its latest valid record, so a final calendar overrides its draft.
    Ties go to the state that sorts last. Nights from the same batch are packed into bitmasks
    first, so each month is shuffled as one row per batch rather than one per night.
    """
    parsed_cols = aliased_columns(
        night=parse_date("night"),
        state=f"lower(btrim(state, {_PADDING}))",
        ingestion_date=parse_date("ingestion_date"),
    )
    nights = raw_calendar.select("listing_id", *parsed_cols, "arrived_at")
    valid_nights = nights.dropna(subset=["listing_id", "night"]).filter(
        nights.state.isin(*NIGHT_STATES)
    )
    state_masks = {
        s: f"bit_or(IF(state = '{s}', shiftleft(1L, day(night) - 1), 0))"
        for s in NIGHT_STATES
    }
    month_col = aliased_columns(_month="trunc(night, 'month')")
    batches = valid_nights.groupBy("listing_id", *month_col, *RECENCY_COLUMNS).agg(
        *aliased_columns(**state_masks)
    )
    superseded_mask = f"""bit_or({" | ".join(NIGHT_STATES)}) OVER (
        PARTITION BY listing_id, _month
        ORDER BY {listed(f"{name} DESC NULLS LAST" for name in RECENCY_COLUMNS)}
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )"""

    def build_current_state_mask(state: str) -> str:
        excluded_mask = " | ".join(
            ["_resent", *(other for other in NIGHT_STATES if other > state)]
        )
        return f"bit_or({state} & ~({excluded_mask}))"

    return (
        batches.select("*", *aliased_columns(_resent=coalesce_zero(superseded_mask)))
        .groupBy("listing_id", "_month")
        .agg(
            *aliased_columns(
                **{state: build_current_state_mask(state) for state in NIGHT_STATES}
            )
        )
    )


def compute_available_night_occupancy(
    monthly_calendar: DataFrame, monthly_stays: DataFrame
) -> DataFrame:
    """Compute occupancy of available nights for each listing and month with calendar data.

    The inputs come from ``aggregate_calendar_by_month`` and ``stays.aggregate_stays_by_month``.
    A night is available if it is marked open or booked, or has a stay. ``unmarked_nights`` have a
    stay but are not marked booked; ``unexplained_nights`` are marked booked but have no stay.
    """
    available_nights = "bit_count(open | booked | _nights)"
    booked_nights = "bit_count(_nights)"
    metrics = aliased_columns(
        stay_month=format_month("_month"),
        offered_nights=available_nights,
        blocked_nights="bit_count(blocked & ~_nights)",
        booked_nights=booked_nights,
        occupancy_pct=share_pct(booked_nights, available_nights),
        usd_per_offered_night=safe_divide(
            coalesce_zero("earned_usd"), available_nights
        ),
        unmarked_nights="bit_count(_nights & ~booked)",
        unexplained_nights="bit_count(booked & ~_nights)",
    )
    joined = monthly_calendar.join(
        monthly_stays, ["listing_id", "_month"], "left"
    ).fillna(0, ["_nights"])
    return joined.select("listing_id", *metrics)

"""Host history queries: superhost status over time."""

from pyspark.sql import DataFrame

from staylake.functions.conversions import parse_boolean, parse_decimal
from staylake.functions.measures import (
    IS_CANCELLED,
    IS_REVENUE_GENERATING,
    format_month,
    coalesce_zero,
    sum_amounts,
)
from staylake.functions.sql import aliased_columns
from staylake.history.listings import cast_listing_versions
from staylake.operators.intervals import split_by_versions, join_as_of
from staylake.schemas import PERCENT


def cast_host_versions(history_df: DataFrame) -> DataFrame:
    """Select each version's validity interval, with status and response rate cast as in staging."""
    response_rate = parse_decimal("response_rate", PERCENT)
    typed_columns = aliased_columns(
        is_superhost=parse_boolean("superhost"), response_rate=response_rate
    )
    return history_df.select("host_id", "valid_from", "valid_to", *typed_columns)


def find_superhost_periods(history_df: DataFrame) -> DataFrame:
    """Find each host's continuous superhost periods. Ongoing periods have a null end date."""
    running_lapse_count = (
        "count_if(NOT is_superhost) OVER (PARTITION BY host_id ORDER BY valid_from)"
    )
    aggregations = aliased_columns(
        spell_start="min(valid_from)",
        spell_end="max_by(valid_to, valid_from)",
        versions="count(*)",
    )
    return (
        cast_host_versions(history_df)
        .select("*", *aliased_columns(_lapses=running_lapse_count))
        .filter("is_superhost")
        .groupBy("host_id", "_lapses")
        .agg(*aggregations)
        .selectExpr(
            "host_id",
            "row_number() OVER (PARTITION BY host_id ORDER BY spell_start) AS spell_no",
            "spell_start",
            "spell_end",
            "datediff(spell_end, spell_start) AS spell_days",
            "versions",
        )
    )


def join_listing_and_host_history(
    listing_history_df: DataFrame, host_history_df: DataFrame
) -> DataFrame:
    """Return the intervals in which neither a listing nor its host at the time changed version."""
    listing_versions_df = cast_listing_versions(listing_history_df).drop(
        "city", "room_type"
    )
    host_versions_df = cast_host_versions(host_history_df)
    return split_by_versions(
        listing_versions_df,
        host_versions_df,
        "host_id",
        ["is_superhost", "response_rate"],
    )


def aggregate_bookings_by_host_status(
    bookings_df: DataFrame, history_df: DataFrame
) -> DataFrame:
    """Aggregate bookings and revenue by booking month and host status as of the booking date."""
    dated_bookings_df = bookings_df.filter("created_at IS NOT NULL")
    versions_df = cast_host_versions(history_df)
    status = (
        "CASE is_superhost WHEN true THEN 'superhost' WHEN false THEN 'regular' END"
    )
    group_keys = aliased_columns(
        created_month=format_month("created_at"),
        host_status=f"coalesce({status}, 'unknown')",
    )
    aggregations = aliased_columns(
        bookings="count(*)",
        cancelled_bookings=f"count_if({IS_CANCELLED})",
        hosts="count(DISTINCT host_id)",
        revenue_usd=coalesce_zero(
            sum_amounts(f"IF({IS_REVENUE_GENERATING}, total_price_usd, NULL)")
        ),
    )
    joined_df = join_as_of(
        dated_bookings_df, versions_df, "host_id", "created_at", ["is_superhost"]
    )
    return joined_df.groupBy(group_keys).agg(*aggregations)

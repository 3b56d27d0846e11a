"""Listing history queries: prices and supply over time.

A listing has at most one version per day, so plain window functions over its versions are safe.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.functions.conversions import parse_decimal
from staylake.functions.measures import coalesce_zero, safe_divide, share_pct
from staylake.functions.sql import literal, aliased_columns
from staylake.operators.frames import union_all
from staylake.operators.intervals import explode_months, join_as_of
from staylake.operators.ordering import summarize_amounts
from staylake.schemas import PRICE

_VERSION_WINDOW = "OVER (PARTITION BY listing_id ORDER BY valid_from)"


def cast_listing_versions(history_df: DataFrame) -> DataFrame:
    """Select validity intervals and hosts, with price, city and room type cleaned as in staging."""
    price = parse_decimal("price_usd", PRICE)
    typed_columns = aliased_columns(
        price_usd=price, city="trim(city)", room_type="trim(room_type)"
    )
    return history_df.select(
        "listing_id", "valid_from", "valid_to", "host_id", *typed_columns
    )


def get_price_history(history_df: DataFrame, listing_id: str) -> DataFrame:
    """Return the numbered versions of one listing, oldest first, with their raw prices."""
    version_no = f"bigint(row_number() {_VERSION_WINDOW}) AS version_no"
    return (
        history_df.filter(F.col("listing_id") == listing_id)
        .selectExpr(
            "listing_id",
            version_no,
            "price_usd",
            "valid_from",
            "valid_to",
            "is_current",
        )
        .orderBy("version_no")
    )


def compare_current_to_as_of(history_df: DataFrame, as_of_date: date) -> DataFrame:
    """Compare each listing's current version with the version valid on ``as_of_date``, if any."""
    version_struct = "struct(valid_from AS since, price_usd, room_type)"
    aggregations = aliased_columns(
        current=f"max({version_struct})",
        past=f"max({version_struct}) FILTER (WHERE valid_from <= {literal(as_of_date)})",
        later_versions=f"count_if(valid_from > {literal(as_of_date)})",
    )
    flattened_columns = [
        f"{prefix}.{field} AS {prefix}_{field}"
        for prefix in ("current", "past")
        for field in ("since", "price_usd", "room_type")
    ]
    comparison_df = (
        cast_listing_versions(history_df).groupBy("listing_id").agg(*aggregations)
    )
    return comparison_df.selectExpr("listing_id", *flattened_columns, "later_versions")


def find_price_changes(history_df: DataFrame) -> DataFrame:
    """Find each numeric change in a listing's price and the number of days at the old price.

    Versions with an unparseable price are skipped.
    """
    change_columns = aliased_columns(
        changed_on="valid_from",
        old_price_usd="_before",
        new_price_usd="price_usd",
        change_pct=share_pct("price_usd - _before", "_before"),
        days_at_old_price=f"datediff(valid_from, lag(valid_from) {_VERSION_WINDOW})",
    )
    return (
        cast_listing_versions(history_df)
        .filter("price_usd IS NOT NULL")
        .selectExpr("*", f"lag(price_usd) {_VERSION_WINDOW} AS _before")
        .filter("NOT price_usd <=> _before")
        .select("listing_id", *change_columns)
        .filter("old_price_usd IS NOT NULL")
    )


def count_bookings_around_changes(
    changes_df: DataFrame, bookings_df: DataFrame, days: int
) -> DataFrame:
    """Add booking counts for the ``days`` days before and after each price change.

    The change date counts as the first day after. Changes and daily booking counts are unioned
    into one timeline per listing to avoid a range join.
    """

    def count_bookings_between(frame_start: str, frame_end: str) -> str:
        window_spec = f"PARTITION BY listing_id ORDER BY changed_on RANGE BETWEEN {frame_start} AND {frame_end}"
        return coalesce_zero(f"sum(_bookings) OVER ({window_spec})")

    daily_bookings_df = (
        bookings_df.filter("created_at IS NOT NULL")
        .groupBy("listing_id", *aliased_columns(changed_on="created_at"))
        .agg(*aliased_columns(_bookings="count(*)"))
    )
    window_columns = aliased_columns(
        bookings_before=count_bookings_between(f"{days} PRECEDING", "1 PRECEDING"),
        bookings_after=count_bookings_between("CURRENT ROW", f"{days - 1} FOLLOWING"),
    )
    timeline_df = union_all([changes_df, daily_bookings_df]).select(
        "*", *window_columns
    )
    return timeline_df.filter("_bookings IS NULL").drop("_bookings")


def compute_month_end_supply(history_df: DataFrame) -> DataFrame:
    """Compute month-end listing counts and mean and median prices per city and room type.

    Covers the month of the first version through the month of the last change. The history is
    scanned several times, so pass a materialized table.
    """
    # A version that expires during a month is no longer valid on that month's last day.
    last_month = F.coalesce(
        F.add_months("valid_to", -1), history_df.agg(F.max("valid_from")).scalar()
    )
    monthly_listings_df = (
        cast_listing_versions(history_df)
        .withColumn("_last_month", last_month)
        .select(
            "*", *aliased_columns(_month=explode_months("valid_from", "_last_month"))
        )
        .select("*", *aliased_columns(month_end="last_day(_month)"))
    )
    group_keys = ["month_end", "city", "room_type"]
    metrics = aliased_columns(
        listings="members",
        priced_listings="amounts",
        avg_price_usd="mean",
        median_price_usd="median",
    )
    return summarize_amounts(monthly_listings_df, group_keys, "price_usd").select(
        *group_keys, *metrics
    )


def compare_paid_to_listed_price(
    bookings_df: DataFrame, history_df: DataFrame
) -> DataFrame:
    """Compare each booking's nightly price with the listed price as of the booking date."""
    versions_df = cast_listing_versions(history_df)
    paid_per_night = f"IF(nights > 0, {safe_divide('total_price_usd', 'nights')}, NULL)"
    price_columns = aliased_columns(
        listed_price_usd="price_usd",
        paid_per_night_usd=paid_per_night,
        price_ratio=safe_divide(paid_per_night, "price_usd"),
    )
    joined_df = join_as_of(
        bookings_df, versions_df, "listing_id", "created_at", ["price_usd"]
    )
    return joined_df.select(
        "booking_id", "listing_id", "created_at", "version_from", *price_columns
    )

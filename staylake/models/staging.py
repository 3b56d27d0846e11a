"""Staging models: trim and cast raw strings, and drop rows with missing IDs.

IDs are never altered and nothing is deduplicated. Staged rows keep ``arrived_at``, which later
steps need to order records with the same key. The ``stage_`` functions also support streaming.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from staylake.functions.conversions import parse_as_type, parse_boolean
from staylake.functions.text import lower_and_trim, title_case
from staylake.operators.latest import latest
from staylake.schemas import BOOKINGS, HOSTS, LISTINGS, REVIEWS, SUB_RATINGS, Entity
from staylake.sources.raw import read_raw

# Predicate that a raw booking must satisfy to be staged.
HAS_BOOKING_KEYS = "(booking_id IS NOT NULL AND listing_id IS NOT NULL)"


def _typed_columns(
    entity: Entity, trimmed: Sequence[str] = (), **overrides: str
) -> list[str]:
    """Build select expressions that cast, trim, override or pass through each raw column."""
    exprs = {
        name: parse_as_type(name, dtype) for name, dtype in entity.typed_columns.items()
    }
    exprs |= {name: f"trim({name})" for name in trimmed} | overrides
    names = entity.raw_schema.names
    return [f"{exprs[name]} AS {name}" if name in exprs else name for name in names]


def stage_listings(raw: DataFrame) -> DataFrame:
    """Stage listings with non-null listing and host IDs, trimming location and room type."""
    columns = _typed_columns(
        LISTINGS, trimmed=["neighbourhood", "city", "country", "room_type"]
    )
    return raw.filter("listing_id IS NOT NULL AND host_id IS NOT NULL").selectExpr(
        *columns
    )


def typed_booking_columns() -> list[str]:
    """Return the select expressions that convert raw bookings to the staging schema."""
    normalized = {
        name: lower_and_trim(name) for name in ("booking_status", "payment_method")
    }
    return _typed_columns(BOOKINGS, **normalized)


def stage_bookings(raw: DataFrame) -> DataFrame:
    """Stage bookings with non-null booking and listing IDs; lowercase status and payment method."""
    return raw.filter(HAS_BOOKING_KEYS).selectExpr(*typed_booking_columns())


def stage_reviews(raw: DataFrame) -> DataFrame:
    """Stage reviews with a non-null ID, adding the mean sub-rating (null unless all four parse)."""
    typed_df = raw.filter("review_id IS NOT NULL").selectExpr(
        *_typed_columns(REVIEWS, trimmed=["review_text"])
    )
    sum_expr = " + ".join(f"double({name})" for name in SUB_RATINGS)
    mean_expr = f"round(({sum_expr}) / {len(SUB_RATINGS)}, 2) AS avg_sub_rating"
    position = typed_df.columns.index("review_text")
    return typed_df.selectExpr(
        *typed_df.columns[:position], mean_expr, *typed_df.columns[position:]
    )


def stage_hosts(raw: DataFrame) -> DataFrame:
    """Stage hosts with a non-null ID; title-case names, lowercase emails and parse booleans."""
    columns = _typed_columns(
        HOSTS,
        trimmed=["city", "country"],
        host_name=title_case("trim(host_name)"),
        host_email=lower_and_trim("host_email"),
        superhost=parse_boolean("superhost"),
        identity_verified=parse_boolean("identity_verified"),
    )
    renames = {"superhost": "is_superhost", "identity_verified": "is_identity_verified"}
    return (
        raw.filter("host_id IS NOT NULL")
        .selectExpr(*columns)
        .withColumnsRenamed(renames)
    )


_STAGING_FUNCTIONS = {
    LISTINGS.name: stage_listings,
    BOOKINGS.name: stage_bookings,
    REVIEWS.name: stage_reviews,
    HOSTS.name: stage_hosts,
}


def read_staged(spark: SparkSession, source: str, entity: Entity) -> DataFrame:
    """Read an entity's raw table from a source directory and apply its staging function."""
    return _STAGING_FUNCTIONS[entity.name](read_raw(spark, source, entity))


def read_latest(
    spark: SparkSession,
    source: str,
    entity: Entity,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Read the latest staged record per key, optionally selecting only the key and ``columns``."""
    return latest(read_staged(spark, source, entity), entity.key, columns)

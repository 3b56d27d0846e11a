"""The default data quality suite. To extend it, pass ``[*SUITE, BusinessRule(...)]`` as checks."""

from staylake.quality.checks import (
    AcceptedValues,
    Check,
    NoOrphans,
    NotNull,
    Relationship,
    BusinessRule,
    Unique,
)
from staylake.schemas import BOOKING_STATUSES, RATINGS, ROOM_TYPES

# Non-nullable columns per table. The first is the primary key and must also be unique.
REQUIRED_COLUMNS = {
    "raw_listings": ("listing_id", "host_id", "price_usd"),
    "raw_bookings": ("booking_id", "listing_id"),
    "raw_reviews": ("review_id", "rating"),
    "raw_hosts": ("host_id",),
    "stg_listings": (
        "listing_id",
        "host_id",
        "price_usd",
        "room_type",
        "rating",
        "city",
        "ingestion_date",
    ),
    "stg_bookings": (
        "booking_id",
        "listing_id",
        "host_id",
        "booking_status",
        "total_price_usd",
        "check_in",
        "check_out",
    ),
    "stg_reviews": (
        "review_id",
        "listing_id",
        "rating",
        "cleanliness",
        "communication",
    ),
    "stg_hosts": ("host_id", "host_name", "is_superhost", "response_rate"),
    "int_bookings_enriched": ("booking_id", "listing_id", "host_id", "total_price_usd"),
    "int_listings_with_metrics": ("listing_id", "city"),
}

VALID_BOOKING_STATUS = AcceptedValues(
    "stg_bookings", "booking_status", BOOKING_STATUSES
)
NO_ORPHAN_BOOKINGS = NoOrphans(
    "stg_bookings", "listing_id", "stg_listings", "no_orphan_bookings"
)
CHECKOUT_AFTER_CHECKIN = BusinessRule(
    "stg_bookings", "checkout_after_checkin", "check_out <= check_in"
)
POSITIVE_REVENUE = BusinessRule(
    "int_bookings_enriched",
    "positive_revenue",
    "booking_status != 'cancelled' AND total_price_usd <= 0",
)
VALID_RATING_RANGE = BusinessRule(
    "stg_reviews",
    "valid_rating_range",
    " OR ".join(f"{name} NOT BETWEEN 1 AND 5" for name in RATINGS),
)

SUITE: tuple[Check, ...] = (
    *(
        NotNull(table, name)
        for table, columns in REQUIRED_COLUMNS.items()
        for name in columns
    ),
    *(Unique(table, columns[0]) for table, columns in REQUIRED_COLUMNS.items()),
    AcceptedValues("raw_listings", "room_type", ROOM_TYPES),
    AcceptedValues("raw_bookings", "booking_status", BOOKING_STATUSES),
    AcceptedValues("stg_listings", "room_type", ROOM_TYPES),
    VALID_BOOKING_STATUS,
    AcceptedValues("stg_reviews", "rating", (1, 2, 3, 4, 5)),
    Relationship("stg_bookings", "listing_id", "stg_listings"),
    Relationship("stg_reviews", "listing_id", "stg_listings"),
    NO_ORPHAN_BOOKINGS,
    CHECKOUT_AFTER_CHECKIN,
    POSITIVE_REVENUE,
    VALID_RATING_RANGE,
)


def declared(check_type: type[Check]) -> list[Check]:
    """Return the suite's checks of exactly this type, excluding subclasses."""
    return [check for check in SUITE if type(check) is check_type]

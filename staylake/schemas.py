"""Schemas for the four marketplace entities: source columns and their staging data types."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

TEXT = "string"
DATE = "date"
WHOLE_NUMBER = "decimal(38,0)"
PRICE = "decimal(10,2)"
AMOUNT = "decimal(20,2)"
PERCENT = "decimal(5,2)"
RATING = "decimal(3,1)"
MEAN_RATING = "decimal(4,2)"

# Accepted values for the categorical columns.
ROOM_TYPES = ("Entire home", "Private room", "Shared room")
BOOKING_STATUSES = ("confirmed", "cancelled", "completed", "pending")

SUB_RATINGS = ("cleanliness", "communication", "location", "value")
RATINGS = ("rating", *SUB_RATINGS)


@dataclass(frozen=True)
class Entity:
    """A record type that is ingested from CSV and stored as strings in Bronze.

    ``fields`` maps the source file's columns, in order, to their data types after staging.
    """

    name: str
    key: str
    fields: Mapping[str, str]

    @property
    def raw_table(self) -> str:
        """The name of the append-only raw table."""
        return f"raw_{self.name}"

    @property
    def feed_table(self) -> str:
        """The name of the change feed table (listings and hosts only)."""
        return f"{self.name.removesuffix('s')}_feed"

    @property
    def text_columns(self) -> list[str]:
        """The source columns plus ``ingestion_date``, which comes from the landing folder."""
        return [*self.fields, "ingestion_date"]

    @property
    def typed_columns(self) -> dict[str, str]:
        """The columns that staging casts to numeric or date types."""
        types = {**self.fields, "ingestion_date": DATE}
        return {
            name: data_type for name, data_type in types.items() if data_type != TEXT
        }

    @property
    def raw_schema(self) -> StructType:
        """The raw table schema: the string columns plus the source file's arrival timestamp."""
        string_fields = [StructField(name, StringType()) for name in self.text_columns]
        return StructType(
            [*string_fields, StructField("arrived_at", TimestampNTZType())]
        )


LISTINGS = Entity(
    "listings",
    key="listing_id",
    fields={
        "listing_id": TEXT,
        "host_id": TEXT,
        "neighbourhood": TEXT,
        "city": TEXT,
        "country": TEXT,
        "room_type": TEXT,
        "price_usd": PRICE,
        "min_nights": WHOLE_NUMBER,
        "max_nights": WHOLE_NUMBER,
        "availability_365": WHOLE_NUMBER,
        "rating": MEAN_RATING,
        "review_count": WHOLE_NUMBER,
        "created_at": DATE,
    },
)

BOOKINGS = Entity(
    "bookings",
    key="booking_id",
    fields={
        "booking_id": TEXT,
        "listing_id": TEXT,
        "guest_id": TEXT,
        "host_id": TEXT,
        "check_in": DATE,
        "check_out": DATE,
        "nights": WHOLE_NUMBER,
        "total_price_usd": PRICE,
        "booking_status": TEXT,
        "payment_method": TEXT,
        "created_at": DATE,
    },
)

REVIEWS = Entity(
    "reviews",
    key="review_id",
    fields={
        "review_id": TEXT,
        "booking_id": TEXT,
        "listing_id": TEXT,
        "reviewer_id": TEXT,
        "rating": RATING,
        "cleanliness": RATING,
        "communication": RATING,
        "location": RATING,
        "value": RATING,
        "review_text": TEXT,
        "reviewed_at": DATE,
    },
)

HOSTS = Entity(
    "hosts",
    key="host_id",
    fields={
        "host_id": TEXT,
        "host_name": TEXT,
        "host_email": TEXT,
        "host_since": DATE,
        "city": TEXT,
        "country": TEXT,
        "superhost": TEXT,
        "total_listings": WHOLE_NUMBER,
        "response_rate": PERCENT,
        "acceptance_rate": PERCENT,
        "identity_verified": TEXT,
    },
)

ENTITIES = (LISTINGS, BOOKINGS, REVIEWS, HOSTS)

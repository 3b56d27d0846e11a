"""Test data generators. All names, addresses and corrupted values are synthetic."""

import csv
import io
import random
from collections.abc import Mapping, Sequence
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from staylake.schemas import BOOKINGS, ENTITIES, HOSTS, LISTINGS, REVIEWS, Entity

ENTITY_BY_TABLE = {entity.raw_table: entity for entity in ENTITIES} | {
    "listing_feed": LISTINGS,
    "host_feed": HOSTS,
}
NOTIFICATION_COLUMNS = ["path", "arrived_at", "content"]

# Use few distinct timestamps to force ties, and include the exact cutoffs between runs.
ARRIVAL_TIMES = [
    datetime(2024, 1, 31, 23, 59, 59, 999999),
    datetime(2024, 7, 1),
    datetime(2024, 7, 2, 8),
    datetime(2024, 10, 1),
    datetime(2024, 12, 28, 23, 59),
    datetime(2024, 12, 29),
    datetime(2025, 1, 1),
]


def _parse_values(text: str) -> list[str | None]:
    """Split a pipe-delimited string into values and prepend None."""
    return [None, *text.split("|")]


def _ids(prefix: str, count: int) -> list[str | None]:
    """Return IDs of varying length. The first is a hot key that also has malformed variants."""
    hot_key = f"{prefix}-001"
    other_ids = [f"{prefix}-{number}" for number in range(2, count)]
    return [
        None,
        "",
        hot_key.lower(),
        f"{hot_key} ",
        *[hot_key] * (count // 5),
        *other_ids,
    ]


_DATES = _parse_values(
    "2023-12-30|2024-01-01|2024-01-31|2024-02-01|02/29/2024| 2024-03-01 |2024-03-01T09:30:00|"
    "2024-06-30|06/30/2024|2024-07-01 15:00:00|2024-12-31|2025-01-02|2024-02-30|2024-05|"
)
_PRICES = _parse_values(
    "100|100.00| 100 |99.995|10000e-2|0|0.004|-45.005|1250.5|7.|.5|123456789|$9|"
)
_COUNTS = _parse_values("0|1|2|2.5|-1|113|365|99999999999|NaN|")
_RATING_VALUES = _parse_values("5|5|5|5|5|4|4.0|4|3|1|4.25|4.85|0|5.5|123.4|great")
_RATES = _parse_values("100|97.5|80|80.00|61|0|97%|1234.5")
_FLAGS = _parse_values("true|true|TRUE|false| true|yes")
_VALUE_POOLS = {
    "listing_id": _ids("LST", 25),
    "host_id": _ids("HST", 25),
    "booking_id": _ids("BKG", 150),
    "review_id": _ids("REV", 200),
    **dict.fromkeys(("guest_id", "reviewer_id"), _ids("GST", 8)),
    "neighbourhood": _parse_values('Old Kiln|The "Ladle"| Quay, North '),
    "city": _parse_values("Avel|Avel| Avel |avel|Avel\t|Éz|ｚ|🌿|"),
    "country": _parse_values("Ost|Ost|Ost |Wes"),
    "room_type": _parse_values("Entire home| Entire home|Private room|Houseboat|"),
    "booking_status": _parse_values(
        "completed|completed|cancelled| CONFIRMED |pending|cancelled\t|"
    ),
    "payment_method": _parse_values("wallet|CHÈQUE| pay_later"),
    "review_text": _parse_values(
        'fine| fine |a "wow", really\r\nyes\n\n|back\\slash|#1 🌿\t|'
    ),
    "host_name": _parse_values("élva o'kerv-THULE jr.| __a_b2c |ÖRL|"),
    "host_email": _parse_values("n/a| |A@x.example| a@X.example|b@x.example")
    + [None] * 12,
    **dict.fromkeys(
        ("check_in", "check_out", "created_at", "reviewed_at", "host_since"), _DATES
    ),
    **dict.fromkeys(("price_usd", "total_price_usd"), _PRICES),
    **dict.fromkeys(
        ("nights", "min_nights", "max_nights", "availability_365"), _COUNTS
    ),
    **dict.fromkeys(("review_count", "total_listings"), _COUNTS),
    **dict.fromkeys(
        ("rating", "cleanliness", "communication", "location", "value"), _RATING_VALUES
    ),
    **dict.fromkeys(("response_rate", "acceptance_rate"), _RATES),
    **dict.fromkeys(("superhost", "identity_verified"), _FLAGS),
}


def generate_edge_case_rows(
    entity: Entity, count: int, rng: random.Random
) -> list[dict]:
    """Generate random raw rows, many of which are duplicates or updates of earlier rows."""

    def generate_row() -> dict:
        arrived_at = rng.choice(ARRIVAL_TIMES)
        partition_dates = [
            str(timestamp.date())
            for timestamp in ARRIVAL_TIMES
            if timestamp <= arrived_at
        ]
        ingestion_date = rng.choice(
            [
                *partition_dates,
                *partition_dates[-1:] * 4,
                f"{arrived_at:%m/%d/%Y}",
                "soon",
                None,
            ]
        )
        fields = {name: rng.choice(_VALUE_POOLS[name]) for name in entity.fields}
        return fields | {"ingestion_date": ingestion_date, "arrived_at": arrived_at}

    rows = [generate_row()]
    while len(rows) < count:
        row = generate_row()
        if rng.random() < 0.4:
            field = rng.choice(list(row))
            changed_fields = rng.choice(
                [[], [field], ["ingestion_date", "arrived_at", field]]
            )
            row = rng.choice(rows) | {name: row[name] for name in changed_fields}
        rows.append(row)
    return rows


def csv_text(records: Sequence[Sequence], **dialect) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, **dialect).writerows(records)
    return buffer.getvalue()


def generate_edge_case_files(rng: random.Random) -> list[dict]:
    """Generate file notifications for each entity, covering every case ingestion must handle."""
    notifications = []
    for entity in ENTITIES:
        header = list(entity.fields)
        body = [
            [row[name] for name in header]
            for row in generate_edge_case_rows(entity, 6, rng)
        ]
        contents = {
            "plain.csv": csv_text([header, *body], lineterminator="\n").removesuffix(
                "\n"
            ),
            "marked.csv": "\ufeff"
            + csv_text([header, [], *body, []], quoting=csv.QUOTE_ALL),
            "ragged.csv": csv_text(
                [[], header, body[0][:-1], body[1], [*body[2], "x"], [" "]]
            ),
            "header_only.csv": csv_text([header]),
            "swapped.csv": csv_text([header[::-1], *body]),
            "wider.csv": csv_text([[*header[1:], "channel", " Z", "channel"], *body]),
            "empty.csv": "",
            "blank.csv": "\ufeff\r\n\n",
            "unfinished.csv.tmp": csv_text([header, *body]),
            "deeper/plain.csv": csv_text([header, *body]),
        }
        for name, content in contents.items():
            ingestion_date = rng.choice(
                ["2025-01-02", "2024-07-01", "007", "not a: date%41"]
            )
            path = f"{entity.name}/ingestion_date={ingestion_date}/{name}"
            notifications.append(
                dict(
                    zip(
                        NOTIFICATION_COLUMNS, (path, rng.choice(ARRIVAL_TIMES), content)
                    )
                )
            )
    return notifications + notifications[::3]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    return {
        "raw_listings": generate_edge_case_rows(LISTINGS, 45, rng),
        "raw_bookings": generate_edge_case_rows(BOOKINGS, 600, rng),
        "raw_reviews": generate_edge_case_rows(REVIEWS, 500, rng),
        "raw_hosts": generate_edge_case_rows(HOSTS, 70, rng),
        "listing_feed": generate_edge_case_rows(LISTINGS, 160, rng),
        "host_feed": generate_edge_case_rows(HOSTS, 200, rng),
        "landing_files": generate_edge_case_files(rng),
    }


def arrow_table(columns: Sequence[str], rows: Sequence[Mapping]) -> pa.Table:
    types = dict.fromkeys(columns, pa.string()) | {"arrived_at": pa.timestamp("us")}
    return pa.Table.from_pylist(list(rows), pa.schema(types))


def write_source(folder: Path, tables: Mapping[str, Sequence[Mapping]]) -> str:
    """Write the source tables to ``folder`` as Parquet. Omitted tables are written empty."""
    columns_by_table = {
        name: entity.raw_schema.names for name, entity in ENTITY_BY_TABLE.items()
    }
    folder.mkdir(exist_ok=True)
    for name, columns in (
        columns_by_table | {"landing_files": NOTIFICATION_COLUMNS}
    ).items():
        pq.write_table(
            arrow_table(columns, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def land_files(folder: Path, notifications: Sequence[Mapping]) -> None:
    """Write each notification's content to its path under the landing directory."""
    for notification in notifications:
        path = folder / notification["path"]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(notification["content"].encode())


def read_table(source: str, name: str) -> list[dict]:
    return pq.read_table(f"{source}/{name}.parquet").to_pylist()


def make_raw_row(day: str | None, arrived: str | None = None, **fields) -> dict:
    """Build a raw row with ingestion date ``day``. The arrival time defaults to the same day."""
    return fields | {
        "ingestion_date": day,
        "arrived_at": datetime.fromisoformat(arrived or day),
    }


def make_raw_df(spark: SparkSession, entity: Entity, *rows: Mapping) -> DataFrame:
    return spark.createDataFrame(
        arrow_table(entity.raw_schema.names, rows), entity.raw_schema
    )

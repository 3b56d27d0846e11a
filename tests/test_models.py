"""Model tests on a fictional marketplace dataset small enough to verify by hand."""

from decimal import Decimal

import pytest

from staylake.history import queries as history
from staylake.ingest.queries import ingest_landing_files
from staylake.models.catalog import MODELS, ModelCatalog
from staylake.models.queries import mart_revenue
from staylake.operators.merge import DuplicateKeyError
from staylake.plans.build import Build, Load
from staylake.sources.table import LOADED_AT
from tests.compare import assert_same_rows
from tests.datasets import make_raw_row, make_raw_df

COLUMNS = {
    "listings": ("listing_id", "host_id", "city", "rating", "availability_365"),
    "bookings": (
        "booking_id",
        "listing_id",
        "host_id",
        "booking_status",
        "total_price_usd",
    ),
    "reviews": ("review_id", "booking_id", "listing_id", "rating"),
    "hosts": ("host_id", "host_name", "superhost"),
}
ROWS = {
    "listings": [
        ("busy", "owner", " Avel ", "3", "8"),
        ("idle", "nobody", "Brin", "4.25", "0"),
    ],
    "bookings": [
        ("paid", "busy", "owner", " Completed", "100"),
        ("handed on", "busy", "former", "pending", "50.01"),
        ("called off", "busy", "owner", "cancelled", "30"),
        ("no status", "busy", "owner", None, "7"),
        ("orphan", "unknown", "owner", "confirmed", "1"),
    ],
    "reviews": [
        ("fair", "paid", "busy", "4.8"),
        ("lost", "no such booking", "busy", "2"),
    ],
    "hosts": [("owner", "ada vel", "TRUE"), ("former", "bo ril", "true")],
}


@pytest.fixture
def marketplace(spark):
    """A factory for readers of ROWS that duplicate the first row of each named entity."""

    def make_reader(*duplicated_entities: str):
        def read(entity):
            rows = (
                ROWS[entity.name]
                + ROWS[entity.name][: entity.name in duplicated_entities]
            )
            records = (dict(zip(COLUMNS[entity.name], row)) for row in rows)
            return make_raw_df(
                spark, entity, *(make_raw_row("2024-03-01", **row) for row in records)
            )

        return read

    return make_reader


def test_listing_mart_counts_revenue_generating_bookings_and_all_reviews(marketplace):
    columns = [
        "host_name",
        "total_bookings",
        "total_revenue_usd",
        "occupancy_rate",
        "avg_rating",
    ]
    assert_same_rows(
        ModelCatalog(marketplace())["mart_listings"].select(columns),
        [("Ada Vel", 2, Decimal("150.01"), 25, 3.4), (None, 0, 0, None, 4.25)],
    )


def test_host_mart_counts_all_bookings_and_their_reviews(marketplace):
    columns = [
        "host_id",
        "active_listings",
        "total_revenue_usd",
        "cancellation_rate_pct",
    ]
    assert_same_rows(
        ModelCatalog(marketplace())["mart_host_performance"].select(
            *columns, "performance_tier"
        ),
        [
            ("owner", 2, 138, 25, "Elite"),
            ("former", 1, Decimal("50.01"), 0, "No reviews yet"),
        ],
    )


def test_revenue_mart_counts_all_bookings_of_known_listings(marketplace):
    metrics = (4, 0, 1, 1, Decimal("150.01"), Decimal("75.01"), 25)
    assert_same_rows(
        ModelCatalog(marketplace())["mart_revenue"],
        [("Avel", None, None, None, *metrics)],
    )


@pytest.mark.parametrize("load, bookings", [(Load.FULL, 28), (Load.DEDUPLICATED, 4)])
def test_duplicate_keys_fan_out_unless_deduplicated(
    marketplace, warehouse, load, bookings
):
    build = Build(warehouse, marketplace("listings", "hosts"), load)
    build.store_all()
    assert build["mart_revenue"].first().total_bookings == bookings
    if load is Load.FULL:
        with pytest.raises(DuplicateKeyError):
            build.verify_keys()


def test_rebuild_replaces_tables_and_exposes_them_to_sql(spark, marketplace, warehouse):
    Build(warehouse, marketplace("listings")).store_all()
    build = Build(warehouse, marketplace())
    build.store_all()
    build.expose(MODELS)
    assert spark.table("mart_listings").count() == 2
    assert all(LOADED_AT in spark.table(name).columns for name in MODELS)


@pytest.mark.parametrize(
    "job",
    [
        ingest_landing_files,
        mart_revenue,
        history.snap_hosts,
        history.rebuild_host_history,
    ],
)
def test_job_is_idempotent_on_same_warehouse(spark, awkward, warehouse, job):
    first = job(spark, awkward, warehouse=warehouse.root).collect()
    second = job(spark, awkward, warehouse=warehouse.root)
    assert all(warehouse.root in path for path in second.inputFiles())
    assert_same_rows(second, first)

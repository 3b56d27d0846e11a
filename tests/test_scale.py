"""Tests for scan efficiency and skew handling, which results on small data cannot reveal."""

import random
import re
from itertools import pairwise

import pytest
from pyspark.sql import DataFrame

from staylake.analytics import queries as analytics
from staylake.audits import queries as audits
from staylake.history import queries as history
from staylake.ingest.bronze import Bronze
from staylake.ingest.landing import read_file_notifications
from staylake.models.staging import stage_bookings
from staylake.operators.frames import create_small_df
from staylake.operators.joins import lookup
from staylake.operators.latest import latest
from staylake.operators.ordering import with_previous
from staylake.plans.incremental import filter_after_high_water_mark
from staylake.quality import queries as quality
from staylake.schemas import BOOKINGS
from tests.plans import get_formatted_plan, collect_physical_plans, count_table_scans

ROWS = 90_000

# Make Spark plan kilobytes of data as it would terabytes: nothing is small enough to broadcast.
LARGE_SCALE_CONF = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}


@pytest.fixture(scope="module")
def cluster(spark):
    session = spark.newSession()
    for name, value in LARGE_SCALE_CONF.items():
        session.conf.set(name, value)
    return session


@pytest.fixture
def skewed(cluster) -> DataFrame:
    """A skewed DataFrame in which a third of the rows share one key."""
    return cluster.range(ROWS, numPartitions=16).selectExpr(
        "IF(id % 3 = 0, 'hot', string(id)) AS key",
        "id % 7 AS ingestion_date",
        "md5(string(id)) AS arrived_at",
    )


def test_hot_key_is_split_when_joined_to_its_aggregates(skewed):
    joined = skewed
    for name in ("first_total", "second_total"):
        totals = skewed.groupBy("key").count().withColumnRenamed("count", name)
        joined = lookup(joined, totals, "key")
    # Spark detects skew by compressed size, so reference every column to prevent pruning.
    tasks = joined.selectExpr("spark_partition_id() AS task", "concat(*) AS row")
    partition_sizes = [
        size for _, size in tasks.groupBy("task").agg({"row": "count"}).collect()
    ]
    assert sum(partition_sizes) == ROWS
    assert max(partition_sizes) < ROWS / 10


def test_latest_deduplicates_within_partitions_before_shuffle(skewed):
    latest_df = latest(skewed, "key")
    assert re.search(
        r"Exchange \(\d+\)\s+\+- WindowGroupLimit", get_formatted_plan(latest_df)
    )
    assert latest_df.count() == ROWS * 2 // 3 + 1


@pytest.mark.parametrize(
    "query",
    [
        analytics.audit_overlapping_stays,
        analytics.booking_pace,
        analytics.calendar_occupancy,
        analytics.city_seasons,
        analytics.city_yield,
        analytics.guest_retention,
        analytics.host_tier_moves,
        analytics.report_best_listings_per_city,
        analytics.vacancy_gaps,
        history.bookings_at_listed_price,
        history.listing_host_timeline,
        history.price_change_response,
        history.revenue_by_status_at_booking,
    ],
)
def test_query_plan_avoids_unscalable_operators(cluster, sample, query):
    plans = collect_physical_plans(query, cluster, sample)
    assert not re.search("CartesianProduct|Broadcast|SinglePartition|Python", plans)
    limits = re.findall(r"row_number\(\), \d+, (Partial|Final)", plans)
    assert (
        limits.count("Partial")
        == limits.count("Final")
        == plans.count("row_number() window")
        > 0
    )


@pytest.mark.parametrize(
    "query",
    [
        analytics.city_yield,
        analytics.report_listings_by_revenue,
        audits.audit_mart_totals,
        audits.audit_skipped_bookings,
        quality.check_not_null,
        quality.check_unique,
        quality.quarantine_bookings,
    ],
)
def test_largest_table_is_scanned_once(cluster, sample, query):
    assert (
        count_table_scans(
            "raw_bookings", collect_physical_plans(query, cluster, sample)
        )
        == 1
    )


def test_previous_row_is_found_across_window_partitions(spark):
    rng = random.Random(2)
    values = [None, *range(4)]
    rows = {(rng.choice("ab"), *rng.choices(values, k=3)) for _ in range(150)}
    order_by = ["day", "hour", "minute"]
    df = create_small_df(spark, list(rows), "key string, day int, hour int, minute int")

    actual = with_previous(df, "key", order_by, 2, order_by).collect()

    sorted_rows = sorted(
        rows, key=lambda row: [-1 if value is None else value for value in row]
    )
    expected = {
        row: prev[1:] for prev, row in pairwise(sorted_rows) if prev[0] == row[0]
    }
    assert len(actual) == len(rows)
    assert {row[:4]: tuple(row.previous) for row in actual if row.previous} == expected


def test_check_prunes_unused_columns(spark, sample):
    plan = get_formatted_plan(quality.check_valid_rating_range(spark, sample))
    (read_schema,) = re.findall("ReadSchema: (.*)", plan)
    assert "cleanliness" in read_schema and "review_text" not in read_schema


def test_price_history_pushes_down_listing_filter(spark, sample):
    plan = get_formatted_plan(history.report_price_history(spark, sample, "LST-007"))
    assert "EqualTo(listing_id,LST-007)" in plan


def test_high_water_mark_prunes_older_bronze_partitions(spark, awkward, warehouse):
    bronze = Bronze(warehouse)
    table = warehouse.table("bookings")
    bronze.load(read_file_notifications(spark, awkward))
    table.replace(spark.range(1), mark="2024-12-31")
    new_df = filter_after_high_water_mark(table, stage_bookings(bronze.read(BOOKINGS)))
    assert re.search(
        r"PartitionFilters: .*ingestion_date.* > 2024-12-31", get_formatted_plan(new_df)
    )

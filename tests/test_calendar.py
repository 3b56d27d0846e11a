"""Test calendar deduplication and its shuffle volume on synthetic data."""

import random
from collections import defaultdict
from datetime import date, datetime

from staylake.analytics.calendar import (
    CALENDAR_SCHEMA,
    NIGHT_STATES,
    aggregate_calendar_by_month,
)
from staylake.operators.frames import create_small_df
from tests.compare import assert_same_rows
from tests.plans import counting_rows


def test_keeps_latest_state_per_night_and_breaks_ties_by_max_state(spark):
    rng = random.Random(4)
    choices = (
        "ABCDEFGH",
        [f"2024-0{month}-{day:02}" for month in (1, 3) for day in range(1, 32)],
        NIGHT_STATES,
        [None, "2024-04-01", "2024-04-02"],
        [datetime(2024, 5, 1), datetime(2024, 5, 2)],
    )
    rows = [tuple(map(rng.choice, choices)) for _ in range(1200)]

    oldest_first = sorted(rows, key=lambda row: (row[3] or "", row[4], row[2]))
    states = {
        (key, date.fromisoformat(night)): state
        for key, night, state, *_ in oldest_first
    }
    expected = defaultdict(lambda: [0] * len(NIGHT_STATES))
    for (key, night), state in states.items():
        expected[key, night.replace(day=1)][NIGHT_STATES.index(state)] |= 1 << (
            night.day - 1
        )

    actual_df = aggregate_calendar_by_month(
        create_small_df(spark, rows, CALENDAR_SCHEMA)
    )
    assert_same_rows(
        actual_df, [(*group_key, *masks) for group_key, masks in expected.items()]
    )


def test_aggregates_nights_by_month_before_shuffle(spark):
    nights_df = spark.range(100 * 366, numPartitions=2).selectExpr(
        "string(id DIV 366) AS listing_id",
        "string(DATE '2024-01-01' + int(id % 366)) AS night",
        "'open' AS state",
        "'2024-12-31' AS ingestion_date",
        "TIMESTAMP_NTZ '2024-12-31' AS arrived_at",
    )
    input_count = nights_df.count()
    with counting_rows(spark) as row_counts:
        assert len(aggregate_calendar_by_month(nights_df).collect()) == 100 * 12
    assert row_counts.shuffled < input_count / 10

"""Backfill of bookings, with one incremental merge per arrival month."""

from datetime import date
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame

from staylake.functions.measures import format_month, coalesce_zero
from staylake.functions.sql import literal, aliased_columns
from staylake.models.staging import HAS_BOOKING_KEYS, typed_booking_columns
from staylake.operators.frames import create_small_df
from staylake.operators.latest import latest
from staylake.operators.merge import append
from staylake.plans.incremental import merge_new_bookings
from staylake.session import run_concurrently
from staylake.sources.folders import Scratch
from staylake.sources.table import Table
from staylake.streaming.state import KeyedState

_LOG_SCHEMA = (
    "run_month string, inserted bigint, updated bigint, table_rows bigint, high_water_mark date,"
    " rows_without_city bigint, stored_amount_usd decimal(20,2)"
)
_RUN_MONTH = f"{format_month('arrived_at')} AS run_month"


def replay_months(
    table: Table,
    log_table: Table,
    raw_bookings: DataFrame,
    listings: DataFrame,
    hosts: DataFrame,
) -> None:
    """Merge raw bookings month by month, using the staged listings and hosts as of each month.

    ``log_table`` gets one row per run. Both tables checkpoint their last completed month, so an
    interrupted replay resumes after it and never reprocesses that month.

    A row seen by one run can never exceed a later run's high-water mark, so the backlog is cast
    once and partitioned by month, and each run reads only its own partition of bookings.
    """
    typed_df = raw_bookings.selectExpr(*typed_booking_columns(), _RUN_MONTH)
    pending_df = typed_df.filter(f"run_month > {literal(log_table.note('month', ''))}")
    with Scratch(table.spark) as scratch:
        backlog_df, *dimensions = run_concurrently(
            table.spark,
            partial(scratch.keep, pending_df, "run_month"),
            partial(scratch.keep, listings.selectExpr("*", _RUN_MONTH)),
            partial(scratch.keep, hosts.selectExpr("*", _RUN_MONTH)),
        )
        for (month,) in sorted(backlog_df.select("run_month").distinct().collect()):
            if table.note("month", "") < month:
                bookings = backlog_df.filter(
                    f"run_month = '{month}' AND {HAS_BOOKING_KEYS}"
                )
                dimensions_as_of = (
                    df.filter(f"run_month <= '{month}'") for df in dimensions
                )
                merge_new_bookings(table, bookings, *dimensions_as_of, month=month)
            _log_merge(table, log_table)
    if not log_table.exists():
        log_table.replace(create_small_df(log_table.spark, [], _LOG_SCHEMA))


def _log_merge(table: Table, log_table: Table) -> None:
    """Log the table's last merge and apply its deltas to the log's running totals.

    The log keeps each booking's contribution as state, which avoids a full table scan.
    """
    version = table.version()
    run_id = log_table.version().number
    batch_df = table.read(version.files.at(version.notes["batch"]))
    contribution_cols = aliased_columns(
        run=str(run_id), unplaced="int(city IS NULL)", amount="total_price_usd"
    )
    contributions = KeyedState(log_table, "contributions", "booking_id")
    added_df = contributions.add(
        batch_df.select("booking_id", *contribution_cols), run_id
    )
    replaced_df = latest(contributions.earlier(), "booking_id", recency=["run"])
    signed_df = added_df.selectExpr("*", "1 AS sign").union(
        replaced_df.selectExpr("*", "-1")
    )
    delta_exprs = (
        coalesce_zero(f"sum(sign * {metric})") for metric in ("1", "unplaced", "amount")
    )
    deltas = signed_df.selectExpr(*delta_exprs).first()
    previous_totals = log_table.note("totals", [0, 0, 0])
    row_count, null_city_count, amount = (
        Decimal(total) + delta for total, delta in zip(previous_totals, deltas)
    )
    month, batch_size, high_water_mark = (
        version.notes[name] for name in ("month", "taken", "mark")
    )
    counts = (deltas[0], batch_size - deltas[0], int(row_count))
    entry = (
        month,
        *counts,
        high_water_mark and date.fromisoformat(high_water_mark),
        int(null_city_count),
        amount,
    )
    totals = [str(total) for total in (row_count, null_city_count, amount)]
    append(
        log_table,
        create_small_df(log_table.spark, [entry], _LOG_SCHEMA),
        month=month,
        totals=totals,
    )

"""Row-level booking validation: quarantine of invalid rows and daily counts for monitoring."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.functions.sql import listed, aliased_columns
from staylake.models.staging import HAS_BOOKING_KEYS, typed_booking_columns
from staylake.operators.joins import flag_matches
from staylake.quality.checks import Check, NotNull
from staylake.quality.suite import (
    CHECKOUT_AFTER_CHECKIN,
    VALID_BOOKING_STATUS,
    REQUIRED_COLUMNS,
    POSITIVE_REVENUE,
)
from staylake.session import map_concurrently
from staylake.sources.folders import Scratch
from staylake.sources.warehouse import Warehouse

_ROW_CHECKS = {
    "bad_dates": CHECKOUT_AFTER_CHECKIN,
    "bad_status": VALID_BOOKING_STATUS,
    "bad_revenue": POSITIVE_REVENUE,
}


def with_rejection_reasons(raw_df: DataFrame, listings: DataFrame) -> DataFrame:
    """Cast raw bookings, adding the original ``raw`` values and any rejection ``reasons``."""
    not_null_checks = (
        NotNull("stg_bookings", name) for name in REQUIRED_COLUMNS["stg_bookings"]
    )
    conditions = {
        **{reason: _any_failure_expr(check) for reason, check in _ROW_CHECKS.items()},
        "missing_value": _any_failure_expr(*not_null_checks),
        "orphan": "listing_id IS NOT NULL AND NOT _listed",
    }
    reasons_sql = listed(
        f"IF({conditions[reason]}, '{reason}', NULL)" for reason in sorted(conditions)
    )
    typed_df = raw_df.selectExpr(*typed_booking_columns(), "struct(*) AS raw")
    flagged_df = flag_matches(typed_df, listings, "listing_id", "_listed")
    return flagged_df.selectExpr(
        *typed_df.columns, f"concat_ws(',', {reasons_sql}) AS reasons"
    )


def quarantine_invalid_bookings(
    warehouse: Warehouse, raw_df: DataFrame, listings: DataFrame
) -> DataFrame:
    """Write valid bookings as typed rows, quarantine the rest as raw, and return the quarantine.

    Each row is cast and validated once, then written to temporary files partitioned by result.
    Neither table is published unless their combined row count matches the input.
    """
    is_valid = F.col("reasons") == ""
    validation_columns = {
        "verdict": F.when(is_valid, "clean").otherwise("refused"),
        "raw": F.when(~is_valid, F.col("raw")),
    }
    clean_table = warehouse.table("clean_bookings")
    quarantine_table = warehouse.table("quarantined_bookings")
    with Scratch(warehouse.spark) as scratch:
        validated_df = scratch.keep(
            with_rejection_reasons(raw_df, listings).withColumns(validation_columns),
            "verdict",
        )
        outputs = {
            clean_table: validated_df.filter("verdict = 'clean'").drop(
                "raw", "reasons", "verdict"
            ),
            quarantine_table: validated_df.filter("verdict = 'refused'").select(
                "raw.*", "reasons"
            ),
        }
        written_files = map_concurrently(
            warehouse.spark, lambda table: table.write(outputs[table]), outputs
        )
    dfs = [raw_df, *(table.read(files) for table, files in zip(outputs, written_files))]
    input_count, *output_counts = map_concurrently(
        warehouse.spark, lambda df: df.count(), dfs
    )
    if sum(output_counts) != input_count:
        raise RuntimeError(
            f"{input_count} bookings came in, but {sum(output_counts)} were written."
        )
    for table, files in zip(outputs, written_files):
        table.publish(files, table.version())
    return quarantine_table.read()


def count_daily_violations(raw_df: DataFrame, listings: DataFrame) -> DataFrame:
    """Count raw bookings, rows dropped by staging and violations in the rest, per arrival date."""
    violations = {
        "orphans": "NOT _listed",
        **{name: _any_failure_expr(check) for name, check in _ROW_CHECKS.items()},
        "late_rows": "ingestion_date < date(arrived_at)",
    }
    count_exprs = {
        name: f"count_if({HAS_BOOKING_KEYS} AND {condition})"
        for name, condition in violations.items()
    }
    dropped_expr = f"count_if(NOT {HAS_BOOKING_KEYS})"
    return (
        flag_matches(
            raw_df.selectExpr(*typed_booking_columns()),
            listings,
            "listing_id",
            "_listed",
        )
        .groupBy(aliased_columns(arrival_date="date(arrived_at)"))
        .agg(
            *aliased_columns(
                rows_arrived="count(*)", rows_dropped=dropped_expr, **count_exprs
            )
        )
    )


def _any_failure_expr(*checks: Check) -> str:
    """Return a SQL predicate for rows failing any check. Supports row-level checks only."""
    return f"coalesce({listed(check.suspect for check in checks)}) IS NOT NULL"

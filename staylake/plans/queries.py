"""Merges and pipeline runs over a source directory, each using its own warehouse by default.

Incremental scenarios start with an initial load of the rows that arrived before ``first_run``.
"""

from collections.abc import Collection, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.ingest.landing import read_file_notifications
from staylake.models.catalog import MODELS, read_models
from staylake.models.intermediate import ENRICHED_COLUMNS
from staylake.operators.frames import union_all
from staylake.operators.merge import append
from staylake.plans.backlog import replay_months
from staylake.plans.build import Build, Load
from staylake.plans.elt import FaultInjectionRun, Run, run_elt
from staylake.plans.release import run_gated_build, rebuild_changed
from staylake.session import map_concurrently
from staylake.sources.raw import RawReader, arrived_before
from staylake.sources.warehouse import Warehouse

FIRST_RUN = date(2024, 10, 1)
YEAR_END_RUN = date(2024, 12, 29)
SECOND_RUN = date(2025, 1, 1)
DAILY_RUNS = (date(2025, 1, 29), date(2025, 1, 30), date(2025, 1, 31), date(2025, 2, 1))


def _run_initial_and_incremental_loads(
    warehouse: Warehouse, source: str, name: str, load_mode: Load, first_run: date
) -> DataFrame:
    """Run the initial load if the table is missing, then an incremental load; return the table."""
    for cutoff in (None,) if warehouse.table(name).exists() else (first_run, None):
        Build(warehouse, RawReader(warehouse.spark, source, cutoff), load_mode).store(
            name
        )
    return warehouse.table(name).read()


def merge_bookings_enriched(
    spark: SparkSession,
    source: str,
    first_run: date = FIRST_RUN,
    warehouse: str | None = None,
) -> DataFrame:
    """Return enriched bookings after an initial load and a high-water mark merge."""
    target = Warehouse.at(spark, warehouse)
    return _run_initial_and_incremental_loads(
        target, source, "int_bookings_enriched", Load.INCREMENTAL, first_run
    )


def merge_listings_with_metrics(
    spark: SparkSession,
    source: str,
    first_run: date = FIRST_RUN,
    warehouse: str | None = None,
) -> DataFrame:
    """Return listing metrics after an initial load and a high-water mark merge."""
    target = Warehouse.at(spark, warehouse)
    return _run_initial_and_incremental_loads(
        target, source, "int_listings_with_metrics", Load.INCREMENTAL, first_run
    )


def merge_late_bookings(
    spark: SparkSession,
    source: str,
    first_run: date = FIRST_RUN,
    warehouse: str | None = None,
) -> DataFrame:
    """Merge enriched bookings, including late-arriving rows, and return each with its outcome."""
    target = Warehouse.at(spark, warehouse)
    bookings = _run_initial_and_incremental_loads(
        target, source, "int_bookings_enriched", Load.CATCH_UP, first_run
    )
    outcome_expr = """CASE
        WHEN inserted_in > 1 THEN 'inserted' WHEN changed_in > 1 THEN 'updated' ELSE 'unchanged'
    END AS outcome"""
    return bookings.selectExpr(*ENRICHED_COLUMNS, outcome_expr)


def refresh_affected_listings(
    spark: SparkSession,
    source: str,
    first_run: date = YEAR_END_RUN,
    warehouse: str | None = None,
) -> DataFrame:
    """Return current listing metrics, recomputing only the listings affected by new rows."""
    target = Warehouse.at(spark, warehouse)
    metrics_df = _run_initial_and_incremental_loads(
        target, source, "int_listings_with_metrics", Load.CATCH_UP, first_run
    )
    return metrics_df.withColumn("refreshed", F.col("computed_in") > 1).drop(
        "computed_in"
    )


def replay_monthly_merges(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Merge bookings month by month and return the merge log."""
    target = Warehouse.at(spark, warehouse)
    models = read_models(spark, source)
    table = target.table("int_bookings_enriched")
    log = target.report("monthly_merges")
    replay_months(
        table, log, models["raw_bookings"], models["stg_listings"], models["stg_hosts"]
    )
    return log.read()


def elt_full_run(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Run a full load, including landed files, and return each table's row and test counts."""
    output_path = Warehouse.at(spark, warehouse).root
    files = read_file_notifications(spark, source)
    run = run_elt(
        spark, source, output_path, files=files, load=Load.FULL, retry_delay_seconds=0
    )
    return run.table_summary()


def elt_incremental_run(
    spark: SparkSession,
    source: str,
    first_run: date = FIRST_RUN,
    second_run: date = SECOND_RUN,
    warehouse: str | None = None,
) -> DataFrame:
    """Run an initial and an incremental load into one warehouse and return the revenue mart."""
    output_path = Warehouse.at(spark, warehouse).root
    run_pipeline = partial(run_elt, spark, source, output_path, retry_delay_seconds=0)
    run_pipeline(until=first_run, run_time=first_run, run_id=f"first-{first_run}")
    return run_pipeline(run_time=second_run).tables["mart_revenue"]


def elt_daily_runs(
    spark: SparkSession,
    source: str,
    days: Sequence[date] = DAILY_RUNS,
    refresh_on: Collection[date] = (DAILY_RUNS[2],),
    warehouse: str | None = None,
) -> DataFrame:
    """Run the pipeline for each day on files landed before it; the last run has no cutoff.

    The first run is a full load. Later runs merge, except for full refreshes on ``refresh_on``.
    Returns table metrics as of each run. Calling it again resumes after the last completed run.
    """
    target = Warehouse.at(spark, warehouse)
    files = read_file_notifications(spark, source)
    report = target.report("daily_runs")
    metric_columns = [
        "load_mode",
        "rows_taken",
        "row_count",
        "tests_failed",
        "revenue_usd",
    ]
    for run_no, (day, cutoff) in enumerate(zip(days, [*days[:-1], None]), start=1):
        if run_no > report.note("runs", 0):
            options = {
                "run_id": f"daily-{day}",
                "run_time": day,
                "retry_delay_seconds": 0,
            }
            landed_files = arrived_before(files, cutoff)
            full_refresh = day in refresh_on
            run = Run(
                target, source, landed_files, full_refresh=full_refresh, **options
            ).execute()
            summary_df = run.table_summary().join(
                run.merge_summary(), "table_name", "left"
            )
            report_df = summary_df.select(
                F.lit(run_no).alias("run_no"), "table_name", *metric_columns
            )
            append(report, report_df, runs=run_no)
    return report.read()


def elt_deduplicated_run(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Build Silver and Gold from the latest row per key and return the host mart."""
    build = Build(
        Warehouse.at(spark, warehouse), RawReader(spark, source), Load.DEDUPLICATED
    )
    build.store_all()
    build.verify_keys()
    return build["mart_host_performance"]


def elt_gated_build(
    spark: SparkSession,
    source: str,
    tolerances: Sequence[int] = (0, 10),
    warehouse: str | None = None,
) -> DataFrame:
    """Run a gated build for each allowed percentage of failing rows and return table statuses.

    Each build uses its own warehouse, at ``allowed_<percentage>`` under the given root.
    """
    root = Warehouse.at(spark, warehouse).root

    def build_with_tolerance(allowed_pct: int) -> DataFrame:
        build = Build(
            Warehouse(spark, f"{root}/allowed_{allowed_pct}"), RawReader(spark, source)
        )
        return run_gated_build(build, allowed_pct).select(
            F.lit(allowed_pct).alias("allowed_pct"), "*"
        )

    return union_all(map_concurrently(spark, build_with_tolerance, tolerances))


def elt_rebuild_changed(
    spark: SparkSession,
    source: str,
    changed: Sequence[str] = ("stg_reviews",),
    warehouse: str | None = None,
) -> DataFrame:
    """Build missing models, then rebuild and test the changed and downstream models."""
    target = Warehouse.at(spark, warehouse)
    build = Build(target, RawReader(spark, source))
    build.store_all(name for name in MODELS if not target.table(name).exists())
    return rebuild_changed(build, changed)


def elt_restart_after_stop(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Inject a failure mid-run, let the run recover and return each step's attempt count."""
    target = Warehouse.at(spark, warehouse)
    run = FaultInjectionRun(
        target, source, load=Load.FULL, retry_delay_seconds=0
    ).execute()
    return run.step_summary().select("step_no", "step", "attempts", "row_count")

"""End-to-end ELT pipeline: ingest, snapshots, staging, intermediate tables, marts and tests.

Tests run last and are non-blocking; use ``release.run_gated_build`` to enforce them as quality
gates. The start and end of each step are logged under the run ID, and each table records the run
that wrote it. Restarting with the same ID therefore resumes the run, even from another process.
"""

import logging
import time
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import UTC, date, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from staylake.functions.sql import literal, aliased_columns
from staylake.history.versions import HISTORY_CONFIGS, BackdatedRunError
from staylake.ingest.bronze import Bronze
from staylake.models.catalog import MODEL_STEPS, RAW_TABLES, get_step_models
from staylake.operators.frames import create_small_df, union_all
from staylake.operators.merge import replace_groups
from staylake.plans.build import REVENUE_COLUMN, Build, Load, LoadModeChangeError
from staylake.plans.journal import RunJournal
from staylake.quality.checks import Check
from staylake.quality.runner import run_checks, with_test_counts
from staylake.quality.suite import SUITE
from staylake.session import map_concurrently
from staylake.sources.warehouse import Warehouse, get_layer
from staylake.streaming.arrivals import run_until_caught_up
from staylake.streaming.jobs import auto_ingest

logger = logging.getLogger(__name__)

# Pipeline steps in execution order, mapped to their output tables.
STEP_TABLES = {
    "ingest": list(RAW_TABLES),
    "snapshot": [config.snapshot_table for config in HISTORY_CONFIGS],
    **{step: get_step_models(step) for step in MODEL_STEPS},
    "test": [],
}
STEP_BY_TABLE = {name: step for step, names in STEP_TABLES.items() for name in names}


@dataclass
class Run:
    """A single pipeline run against a warehouse.

    Attributes:
        warehouse: Storage for all layers; empty on the first run.
        source: Optional directory of raw tables included in Bronze alongside the ingested files.
        files: Landed files to ingest first, as a DataFrame or stream from ``ingest.landing``.
        load: Load mode for intermediate tables; defaults to an initial full load, then merges.
        full_refresh: Rebuild those tables, recovering skipped rows and allowing ``load`` to change.
        until: Read only rows that arrived before this date, to reproduce an earlier run.
        checks: The data tests to run at the end.
        run_id: Pass the ID of an interrupted run to resume it.
        run_time: Effective time for opening and closing snapshot versions; defaults to now (UTC).
        retries: Maximum number of retries for a failed step.
        retry_delay_seconds: Delay before each retry.
    """

    warehouse: Warehouse
    source: str | None = None
    files: DataFrame | None = None
    load: Load = Load.INCREMENTAL
    full_refresh: bool = False
    until: date | None = None
    checks: Sequence[Check] = SUITE
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)
    run_time: date = field(default_factory=lambda: datetime.now(UTC))
    retries: int = 1
    retry_delay_seconds: float = 300

    @cached_property
    def journal(self) -> RunJournal:
        """The persistent log of this run's steps."""
        return RunJournal(self.warehouse, self.run_id)

    @cached_property
    def tables(self) -> Build:
        """All tables by name. Bronze is pinned on first use so all steps read the same data."""
        read_bronze = Bronze(self.warehouse).reader(self.source, self.until)
        return Build(self.warehouse, read_bronze, self.load, self.full_refresh)

    def execute(self) -> "Run":
        """Run the unfinished steps and write the step report, even on failure."""
        try:
            for step in STEP_TABLES:
                is_needed = step != "ingest" or self.files is not None
                if is_needed and not self.journal.is_finished(step):
                    self._perform_with_retries(step)
        finally:
            self._store_report("run_steps", self.journal.as_frame())
        return self

    def store_model(self, name: str) -> None:
        """Materialize a model unless an earlier attempt of this run already did."""
        if self.warehouse.table(name).note("run_id") != self.run_id:
            self.tables.store(name, run_id=self.run_id)

    def test_results(self) -> DataFrame:
        """Return one row per data test in this run."""
        return self._read_report("test_results")

    def table_summary(self) -> DataFrame:
        """Return each table's layer, row count, test counts and revenue."""
        layer = aliased_columns(
            layer=_table_label_expr({name: get_layer(name) for name in STEP_BY_TABLE})
        )
        summary_df = with_test_counts(
            self._sizes(list(STEP_BY_TABLE)), self.test_results()
        )
        return summary_df.select(
            "table_name",
            *layer,
            "row_count",
            "tests_run",
            "tests_failed",
            "revenue_usd",
        )

    def merge_summary(self) -> DataFrame:
        """Return each intermediate table's load mode and rows loaded, for a merge-based run."""

        def get_load_stats(name: str) -> tuple:
            metadata = self.warehouse.table(name).version().notes
            if metadata.get("run_id") != self.run_id:
                return name, "merge", 0
            return name, metadata.get("load_mode"), metadata.get("taken")

        rows = list(map(get_load_stats, STEP_TABLES["intermediate"]))
        schema = "table_name string, load_mode string, rows_taken bigint"
        return create_small_df(self.warehouse.spark, rows, schema)

    def step_summary(self) -> DataFrame:
        """Return each step's status and output row count (test count for the test step)."""
        output_tables = [
            name for step in self.journal.steps() for name in STEP_TABLES[step]
        ]
        tests_df = self.test_results().selectExpr("'test' AS step", "1L AS row_count")
        row_counts_df = (
            self._sizes(output_tables)
            .select(
                *aliased_columns(step=_table_label_expr(STEP_BY_TABLE)), "row_count"
            )
            .union(tests_df)
            .groupBy("step")
            .agg(*aliased_columns(row_count="sum(row_count)"))
        )
        steps_df = self._read_report("run_steps")
        return steps_df.join(row_counts_df, "step", "left").select(
            *steps_df.columns, "row_count"
        )

    def _sizes(self, names: list[str]) -> DataFrame:
        """Like ``Build.measure``, but reuse row counts from the tests to avoid rescanning."""
        row_counts = dict(
            self.test_results().select("table_name", "table_rows").dropna().collect()
        )
        reusable = [
            n
            for n in names
            if n in row_counts and REVENUE_COLUMN not in self.tables[n].columns
        ]
        rows = [(name, row_counts[name]) for name in reusable]
        measured_df = self.tables.measure(
            name for name in names if name not in reusable
        )
        schema = "table_name string, row_count bigint"
        return union_all(
            [measured_df, create_small_df(self.warehouse.spark, rows, schema)]
        )

    def _perform_with_retries(self, step: str) -> None:
        for retries_left in range(self.retries, -1, -1):
            logger.info("Run %s: starting step '%s'", self.run_id, step)
            self.journal.start(step)
            try:
                self._perform(step)
            except Exception as error:
                self.journal.fail(step, error)
                if not retries_left or isinstance(
                    error, (BackdatedRunError, LoadModeChangeError)
                ):
                    raise
                logger.warning(
                    "Run %s: step '%s' will be retried: %s", self.run_id, step, error
                )
                time.sleep(self.retry_delay_seconds)
            else:
                self.journal.finish(step)
                return

    def _perform(self, step: str) -> None:
        spark = self.warehouse.spark
        if step == "ingest" and self.files.isStreaming:
            run_until_caught_up(auto_ingest(self.files, self.warehouse))
        elif step == "ingest":
            Bronze(self.warehouse).load(self.files)
        elif step == "snapshot":
            self.tables.take_snapshots(self.run_time)
        elif step == "test":
            self._store_report(
                "test_results", run_checks(self.checks, self.tables).as_frame(spark)
            )
        else:
            map_concurrently(spark, self.store_model, STEP_TABLES[step])

    def _store_report(self, name: str, df: DataFrame) -> None:
        """Replace this run's rows in a report table shared by all runs."""
        report_df = df.select(*aliased_columns(run_id=literal(self.run_id)), "*")
        replace_groups(self.warehouse.report(name), report_df, "run_id")

    def _read_report(self, name: str) -> DataFrame:
        report_df = self.warehouse.report(name).read()
        return report_df.filter(f"run_id = {literal(self.run_id)}").drop("run_id")


class FaultInjectionRun(Run):
    """A run that injects a single failure to verify that a deployment can recover.

    The first attempt fails after writing the listing metrics but before publishing them.
    """

    def store_model(self, name: str) -> None:
        """Materialize a model, failing the first attempt at the listing metrics."""
        is_first_attempt = self.journal.steps()[STEP_BY_TABLE[name]]["attempts"] == 1
        if name == "int_listings_with_metrics" and is_first_attempt:
            self.warehouse.table(name).write(self.tables.compute(name))
            raise InterruptedError(
                f"the recovery drill stopped it before {name} was published"
            )
        super().store_model(name)


def run_elt(spark: SparkSession, source: str | None, warehouse: str, **options) -> Run:
    """Run the pipeline from a source directory into a warehouse; see ``Run`` for options.

    Without a source directory, Bronze contains only data ingested from landed files.
    """
    return Run(Warehouse(spark, warehouse), source, **options).execute()


def _table_label_expr(labels: dict[str, str]) -> str:
    """Return a SQL expression that maps ``table_name`` to its label."""
    return f"map_from_arrays({literal([*labels])}, {literal([*labels.values()])})[table_name]"

"""Builds that use data tests as quality gates for downstream models and releases."""

from collections import Counter
from collections.abc import Iterable, Sequence
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.models.catalog import MODELS, RAW_TABLES, with_downstream
from staylake.operators.frames import create_small_df
from staylake.plans.build import Build
from staylake.quality.checks import Check
from staylake.quality.runner import run_checks, with_test_counts
from staylake.quality.suite import SUITE

_GATE_SCHEMA = (
    "table_name string, status string, row_count bigint, blocking_tests bigint"
)


def run_gated_build(
    build: Build, allowed_pct: float = 0, checks: Sequence[Check] = SUITE
) -> DataFrame:
    """Build and test each table only after all its model and test dependencies have passed.

    A test blocks if its failures exceed ``allowed_pct`` percent of the table's rows. Returns one
    row per table with status 'passed', 'failed' or 'skipped'. Skipped tables are not written.
    """
    dependencies = _get_dependencies(checks)
    statuses = {name: (name, "skipped", None, None) for name in dependencies}
    sorter = TopologicalSorter(dependencies)
    sorter.prepare()
    while ready := sorter.get_ready():
        build.store_all(ready)
        results = run_checks(_get_table_checks(checks, ready), build, also_count=ready)
        blocking_counts = Counter(
            check.table for check in results.exceeding(allowed_pct)
        )
        for name in ready:
            status = "failed" if blocking_counts[name] else "passed"
            statuses[name] = (
                name,
                status,
                results.table_rows[name],
                blocking_counts[name],
            )
        sorter.done(*(name for name in ready if not blocking_counts[name]))
    report_df = create_small_df(
        build.warehouse.spark, list(statuses.values()), _GATE_SCHEMA
    )
    return build.warehouse.report("gate_results").replace(report_df.hint("rebalance"))


def rebuild_changed(
    build: Build, changed: Iterable[str], checks: Sequence[Check] = SUITE
) -> DataFrame:
    """Rebuild the changed and downstream models, and run only their tests.

    Returns one row per model, indicating whether a failed test should block the release.
    """
    affected_models = with_downstream(changed)
    build.store_all(affected_models)
    results_df = run_checks(_get_table_checks(checks, affected_models), build).as_frame(
        build.warehouse.spark
    )
    report_df = build.warehouse.report("release_tests").replace(results_df)
    return with_test_counts(build.measure(MODELS), report_df).select(
        "table_name",
        F.col("table_name").isin(affected_models).alias("rebuilt"),
        "row_count",
        "tests_run",
        "tests_failed",
        (F.col("tests_failed") > 0).alias("blocks_release"),
    )


def _get_table_checks(checks: Sequence[Check], tables: Sequence[str]) -> list[Check]:
    return [check for check in checks if check.table in tables]


def _get_dependencies(checks: Sequence[Check]) -> dict[str, set[str]]:
    """Map each table to the other tables that its model or tests depend on."""
    dependencies = {name: set() for name in RAW_TABLES}
    dependencies |= {name: set(model.inputs) for name, model in MODELS.items()}
    for check in checks:
        if check.parent_table not in (None, check.table):
            dependencies[check.table].add(check.parent_table)
    return dependencies

"""Run the declared data quality checks.

Each table is scanned once, reading only the columns its checks use, and a single aggregation
computes the counts for all checks. There are no joins, so a hot key is just another counter.
"""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark import errors
from pyspark.sql import DataFrame, SparkSession

from staylake.functions.sql import listed, literal, aliased_columns
from staylake.operators.frames import create_small_df
from staylake.quality.checks import Check, NotNull, BusinessRule, TableProvider
from staylake.quality.probes import Probe, evaluate_probes, get_scan_group

_RESULT_SCHEMA = (
    "test_name string, table_name string, column_name string,"
    " failures bigint, table_rows bigint, passed boolean, error string"
)
# Raised by a check with an invalid table, column or SQL. Cluster failures are not caught.
_CHECK_EXECUTION_ERRORS = (
    FileNotFoundError,
    KeyError,
    errors.AnalysisException,
    errors.ArithmeticException,
    errors.ArrayIndexOutOfBoundsException,
    errors.DateTimeException,
    errors.IllegalArgumentException,
    errors.SparkNoSuchElementException,
    errors.SparkRuntimeException,
    errors.SparkUpgradeException,
)


@dataclass(frozen=True)
class CheckResults:
    """Failure counts per check, errors for checks that could not run, and table row counts."""

    failures: dict[Check, int]
    broken: dict[Check, str]
    table_rows: dict[str, int | None]

    def exceeding(self, allowed_pct: float) -> list[Check]:
        """Return the checks that errored or failed on more than ``allowed_pct`` percent of rows."""
        return [*self.broken] + [
            check
            for check, failures in self.failures.items()
            if failures * 100 > allowed_pct * self.table_rows[check.table]
        ]

    def as_frame(self, spark: SparkSession) -> DataFrame:
        """Return one row per check. Errored checks have ``error`` set and ``passed`` false."""

        def to_row(check: Check) -> tuple:
            failures = self.failures.get(check)
            row_count = self.table_rows[check.table]
            return (
                *check.label,
                failures,
                row_count,
                failures == 0,
                self.broken.get(check),
            )

        rows = [to_row(check) for check in (*self.failures, *self.broken)]
        return create_small_df(spark, rows, _RESULT_SCHEMA).hint("rebalance")


def run_checks(
    checks: Sequence[Check], tables: TableProvider, also_count: Iterable[str] = ()
) -> CheckResults:
    """Run the checks and count the rows in their tables and in the ``also_count`` tables."""
    count_checks = _row_count_checks([*(check.table for check in checks), *also_count])
    failures, error_messages = _evaluate(
        [*dict.fromkeys(checks), *count_checks], tables
    )
    return CheckResults(
        failures={check: failures[check] for check in checks if check in failures},
        broken={
            check: error_messages[check] for check in checks if check in error_messages
        },
        table_rows={check.table: failures.get(check) for check in count_checks},
    )


def find_failing_values(checks: Sequence[Check], tables: TableProvider) -> DataFrame:
    """Return each ``value`` that fails a check, with its number of ``occurrences``."""
    label_columns = aliased_columns(
        table_name=f"{literal([check.table for check in checks])}[check_no]",
        column_name=f"{literal([check.column for check in checks])}[check_no]",
    )
    failing_df = _count_candidate_failures(checks, tables).filter("failures > 0")
    return failing_df.select(*label_columns, "value", "occurrences")


def count_nulls(checks: Sequence[NotNull], tables: TableProvider) -> DataFrame:
    """Return ``null_rows`` for each required column, along with its table's ``total_rows``."""
    all_checks = [*checks, *_row_count_checks(check.table for check in checks)]

    def build_counts_struct(check: NotNull) -> str:
        return f"""struct(
            {literal(check.table)} AS table_name,
            {literal(check.column)} AS column_name,
            coalesce(totals[{all_checks.index(*_row_count_checks([check.table]))}], 0) AS total_rows,
            coalesce(totals[{all_checks.index(check)}], 0) AS null_rows
        )"""

    return (
        _count_failures(all_checks, tables)
        .selectExpr(
            "map_from_entries(collect_list(struct(check_no, failures))) AS totals"
        )
        .selectExpr(f"inline(array({listed(map(build_counts_struct, checks))}))")
    )


def with_test_counts(df: DataFrame, results_df: DataFrame) -> DataFrame:
    """Add ``tests_run`` and ``tests_failed`` from the check results, joining on ``table_name``."""
    counts_df = results_df.groupBy("table_name").agg(
        *aliased_columns(tests_run="count(*)", tests_failed="count_if(NOT passed)")
    )
    return df.join(counts_df, "table_name", "left").fillna(
        0, ["tests_run", "tests_failed"]
    )


def _evaluate(
    checks: list[Check], tables: TableProvider
) -> tuple[dict[Check, int], dict[Check, str]]:
    """Count failures in one job. On error, bisect the checks to isolate the ones that raise."""
    failures, error_messages = {}, {}
    pending = [checks] if checks else []
    while pending:
        group = pending.pop()
        try:
            totals = _count_failures(group, tables).collect()
        except _CHECK_EXECUTION_ERRORS as error:
            if mid := len(group) // 2:
                pending += [group[:mid], group[mid:]]
            else:
                message = (
                    f"Unknown table {error}"
                    if isinstance(error, KeyError)
                    else str(error)
                )
                error_messages[group[0]] = message.strip().partition("\n")[0]
        else:
            failures |= dict.fromkeys(group, 0) | {
                group[index]: total for index, total in totals
            }
    return failures, error_messages


def _row_count_checks(table_names: Iterable[str]) -> list[Check]:
    return [
        BusinessRule(name, "any_row", "true") for name in dict.fromkeys(table_names)
    ]


def _count_failures(checks: Sequence[Check], tables: TableProvider) -> DataFrame:
    return (
        _count_candidate_failures(checks, tables)
        .groupBy("check_no")
        .agg(*aliased_columns(failures="sum(failures)"))
    )


def _count_candidate_failures(
    checks: Sequence[Check], tables: TableProvider
) -> DataFrame:
    """Count ``occurrences``, ``parents`` and ``failures`` per ``check_no`` and candidate ``value``.

    Checks with the same scan group and candidate expression form a ``family``. They share one row
    per value, with a counter (``lane``) for each table, so a key is shuffled only once regardless
    of how many layers check it.
    """
    families = defaultdict(list)
    counter_indexes = defaultdict(dict)
    probes = defaultdict(dict)
    check_nos_by_expr = defaultdict(list)

    def register_counter(check: Check, table: str) -> int:
        family = (get_scan_group(check.table), check.suspect)
        index = counter_indexes[family].setdefault(table, len(counter_indexes[family]))
        probes[table][
            Probe([*counter_indexes].index(family), index, f"string({check.suspect})")
        ] = None
        return index

    for check_no, check in enumerate(checks):
        table_index = register_counter(check, check.table)
        parent_index = (
            register_counter(check, check.parent_table) if check.parent_table else None
        )
        families[get_scan_group(check.table), check.suspect].append(
            (check_no, table_index, parent_index)
        )
        check_nos_by_expr[check.failures].append(str(check_no))
    max_counters = max(map(len, counter_indexes.values()))
    sum_exprs = listed(
        f"sum(IF(lane = {index}, weight, 0))" for index in range(max_counters)
    )
    count_columns = aliased_columns(
        check_no="member[0]", occurrences="sums[member[1]]", parents="sums[member[2]]"
    )
    failure_exprs = listed(
        f"IF(check_no IN ({listed(check_nos)}), {expr}, NULL)"
        for expr, check_nos in check_nos_by_expr.items()
    )
    return (
        evaluate_probes(
            tables,
            {table: list(table_probes) for table, table_probes in probes.items()},
        )
        .groupBy("family", "value")
        .agg(*aliased_columns(sums=f"array({sum_exprs})"))
        .selectExpr("*", f"explode({literal([*families.values()])}[family]) AS member")
        .select("value", *count_columns)
        .filter("occurrences > 0")
        .selectExpr("*", f"coalesce({failure_exprs}) AS failures")
    )

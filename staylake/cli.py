"""The command line: whole runs, gated and selective builds, ingestion, and SQL on the results."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from staylake.audits.differences import count_column_changes
from staylake.ingest.bronze import Bronze
from staylake.ingest.landing import MAX_FILE_BYTES, read_landing_folder
from staylake.learning.queries import predict_cancellations, suggest_listing_prices
from staylake.models.catalog import MODELS, MATERIALIZED_MODELS
from staylake.plans.build import Build, Load, get_load_mode
from staylake.plans.elt import STEP_BY_TABLE, run_elt
from staylake.plans.release import run_gated_build, rebuild_changed
from staylake.quality.runner import run_checks
from staylake.quality.suite import SUITE
from staylake.session import get_session
from staylake.sources.warehouse import Warehouse, store
from staylake.streaming.arrivals import run_until_caught_up
from staylake.streaming.jobs import auto_ingest

# The exit status of a command that did its work but found failing data tests.
EXIT_TESTS_FAILED = 3

_SCORING_FUNCTIONS = {
    "cancellations": predict_cancellations,
    "prices": suggest_listing_prices,
}


def run(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Ingest, snapshot, build all models and test them."""
    options = {
        name: value
        for name in ("run_id", "run_time")
        if (value := vars(arguments)[name])
    }
    finished = run_elt(
        spark,
        arguments.source,
        arguments.warehouse,
        files=(
            read_landing_folder(spark, arguments.landing, streaming=True)
            if arguments.landing
            else None
        ),
        load=_load(spark, arguments),
        full_refresh=arguments.full_refresh,
        retry_delay_seconds=arguments.retry_delay,
        **options,
    )
    return _print_report(finished.table_summary(), "tests_failed > 0")


def snapshot(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Extend the histories of listings and hosts, and build nothing else."""
    _create_build(spark, arguments).take_snapshots(
        arguments.run_time or datetime.now(UTC)
    )
    return 0


def build(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Build each model only after everything it reads has passed its tests."""
    return _print_report(
        run_gated_build(_create_build(spark, arguments), arguments.allowed_pct),
        "status = 'failed'",
    )


def rebuild(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Rebuild and test changed models and those downstream of them."""
    return _print_report(
        rebuild_changed(_create_build(spark, arguments), arguments.models),
        "blocks_release",
    )


def test(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Run the data tests on the tables as they are stored."""
    return _print_report(
        run_checks(SUITE, _create_build(spark, arguments)).as_frame(spark), "NOT passed"
    )


def ingest(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Load new files from a landing folder into Bronze, once or continuously."""
    files = read_landing_folder(spark, arguments.landing, streaming=True)
    job = auto_ingest(files, Warehouse(spark, arguments.warehouse), arguments.by_name)
    if arguments.every:
        job.trigger(
            processingTime=f"{arguments.every} seconds"
        ).start().awaitTermination()
    else:
        run_until_caught_up(job)
    return 0


def refresh(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Load every landed file that Bronze lacks, by its columns' names, and count the outcomes."""
    bronze = Bronze(Warehouse(spark, arguments.warehouse))
    files = read_landing_folder(
        spark, arguments.landing, max_file_bytes=arguments.max_file_mb << 20
    )
    bronze.load(files, by_name=True)
    return _print_report(bronze.file_log().groupBy("status").count())


def score(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Store a saved model's predictions in Gold, after fitting it anew if asked to."""
    query = _SCORING_FUNCTIONS[arguments.model]
    scored = query(
        spark, arguments.source, warehouse=arguments.warehouse, refit=arguments.refit
    )
    store(
        f"predicted_{arguments.model}",
        scored,
        warehouse=arguments.warehouse,
        layer="gold",
    )
    return 0


def sql(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Query the raw tables, snapshots and models by name, and show the result or export it."""
    _create_build(spark, arguments).expose(STEP_BY_TABLE)
    result = spark.sql(arguments.statement)
    if arguments.output:
        as_they_are = {
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
        }
        result.write.csv(arguments.output, header=True, escape='"', **as_they_are)
    else:
        result.show(arguments.rows, truncate=False)
    return 0


def diff(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Count what has changed in a stored model since one of its earlier versions."""
    table = Warehouse(spark, arguments.warehouse).table(arguments.model)
    new = table.read()
    earlier = table.version(arguments.since or table.version().number - 1)
    old = table.read(earlier.files) if earlier.files else new.where("false")
    return _print_report(count_column_changes(old, new, MODELS[arguments.model].key))


def main(argv: Sequence[str] | None = None) -> int:
    """Run the command that the arguments name, and give its exit status."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("staylake").setLevel(logging.INFO)
    return arguments.action(get_session(), arguments)


def _create_build(spark: SparkSession, arguments: argparse.Namespace) -> Build:
    warehouse = Warehouse(spark, arguments.warehouse)
    read_bronze = Bronze(warehouse).reader(arguments.source)
    return Build(
        warehouse, read_bronze, _load(spark, arguments), arguments.full_refresh
    )


def _load(spark: SparkSession, arguments: argparse.Namespace) -> Load:
    """The load that was asked for, else the warehouse's own, else the incremental one."""
    stored = get_load_mode(
        Warehouse(spark, arguments.warehouse).table("int_bookings_enriched")
    )
    return Load(arguments.load or stored or Load.INCREMENTAL)


def _print_report(report: DataFrame, failure: str = "false") -> int:
    """Print a report with one row per table, test or column, and give the exit status."""
    rows = report.selectExpr("*", f"{failure} AS _failed").toPandas().convert_dtypes()
    print(
        rows.sort_values(report.columns).to_string(columns=report.columns, index=False)
    )
    return EXIT_TESTS_FAILED if rows["_failed"].any() else 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="staylake", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def command(action: Callable) -> argparse.ArgumentParser:
        options = commands.add_parser(action.__name__, help=action.__doc__)
        options.set_defaults(action=action, load=None, full_refresh=False)
        options.add_argument(
            "--warehouse", required=True, help="folder of the stored layers"
        )
        return options

    def reading_bronze(action: Callable) -> argparse.ArgumentParser:
        options = command(action)
        options.add_argument(
            "--source", help="folder of raw tables that belong to Bronze too"
        )
        return options

    def loading(action: Callable) -> argparse.ArgumentParser:
        options = reading_bronze(action)
        loads = [load.value for load in Load]
        options.add_argument(
            "--load", choices=loads, help="default: as before, or incremental"
        )
        options.add_argument(
            "--full-refresh", action="store_true", help="load Silver afresh"
        )
        return options

    options = loading(run)
    options.add_argument("--landing", help="folder of landed CSV files to load first")
    options.add_argument("--run-id", help="give the id of a stopped run to continue it")
    options.add_argument(
        "--run-time", type=datetime.fromisoformat, help="time of the snapshots"
    )
    options.add_argument("--retry-delay", type=float, default=300, metavar="SECONDS")

    options = reading_bronze(snapshot)
    options.add_argument(
        "--run-time", type=datetime.fromisoformat, help="default: now, in UTC"
    )

    options = loading(build)
    options.add_argument(
        "--allowed-pct", type=float, default=0, help="failures tolerated per test"
    )

    options = reading_bronze(rebuild)
    options.set_defaults(full_refresh=True)
    options.add_argument("models", nargs="+", choices=MODELS, metavar="MODEL")

    reading_bronze(test)

    options = command(ingest)
    options.add_argument("--landing", required=True, help="folder of landed CSV files")
    options.add_argument(
        "--every", type=int, metavar="SECONDS", help="keep watching the folder"
    )
    options.add_argument(
        "--by-name", action="store_true", help="take reordered and wider files"
    )

    options = command(refresh)
    options.add_argument("--landing", required=True, help="folder of landed CSV files")
    options.add_argument("--max-file-mb", type=int, default=MAX_FILE_BYTES >> 20)

    options = command(score)
    options.add_argument("--source", required=True, help="folder of raw tables")
    options.add_argument(
        "--refit", action="store_true", help="fit and save a new version first"
    )
    options.add_argument("model", choices=_SCORING_FUNCTIONS)

    options = reading_bronze(sql)
    options.add_argument(
        "--rows", type=int, default=100, help="rows to show; default: 100"
    )
    options.add_argument(
        "--output", help="new folder to write the whole result to, as CSV"
    )
    options.add_argument("statement")

    options = command(diff)
    options.add_argument(
        "--since", type=int, metavar="VERSION", help="default: the one before"
    )
    options.add_argument("model", choices=MATERIALIZED_MODELS, metavar="MODEL")
    return parser

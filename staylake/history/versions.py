"""SCD Type 2 history: create a new version of a key whenever a tracked column changes.

Versions store the raw strings and change detection compares them null-safely, so '100' differs from
'100.00' and null equals only null. A version is valid from ``valid_from`` (inclusive) to
``valid_to`` (exclusive). Every key has exactly one open version, and rows are never deleted.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.functions.conversions import parse_date
from staylake.functions.sql import listed
from staylake.operators.latest import latest
from staylake.operators.merge import compact_files
from staylake.schemas import HOSTS, LISTINGS, Entity
from staylake.sources.raw import timestamp_literal
from staylake.sources.table import Files, Table, with_load_time


@dataclass(frozen=True)
class HistoryConfig:
    """An entity and the columns tracked for SCD Type 2 change detection."""

    entity: Entity
    tracked: tuple[str, ...]

    @property
    def key(self) -> str:
        """The entity's business key column."""
        return self.entity.key

    @property
    def columns(self) -> list[str]:
        """The source columns stored in each version."""
        return [name for name in self.entity.text_columns if name != "created_at"]

    @property
    def snapshot_table(self) -> str:
        """The name of the entity's snapshot table."""
        return f"snap_{self.entity.name}"


LISTING_HISTORY = HistoryConfig(
    LISTINGS, ("price_usd", "room_type", "availability_365", "rating")
)
HOST_HISTORY = HistoryConfig(
    HOSTS, ("superhost", "response_rate", "acceptance_rate", "total_listings")
)
HISTORY_CONFIGS = (LISTING_HISTORY, HOST_HISTORY)


class BackdatedRunError(ValueError):
    """Raised when a snapshot predates the latest run and would rewrite history."""


def take_snapshot(
    table: Table,
    raw_df: DataFrame,
    tracking: HistoryConfig,
    run_time: date,
    only_new: bool = False,
    **metadata,
) -> None:
    """Merge the latest record for each key into the history table, effective at ``run_time``.

    ``run_time`` is a datetime, or a date interpreted as midnight. Every change opens a version, even
    in a second run with the same timestamp. Each version gets a ``version_id`` surrogate key. Open
    versions are stored in separate files, so the merge neither reads nor rewrites closed ones.
    Replaying an earlier run is a no-op; any other earlier timestamp raises ``BackdatedRunError``.

    The latest record for each key is stored alongside the history. With ``only_new``, those records
    replace the input of earlier runs, so ``raw_df`` only needs the records that arrived since.
    """
    table_version = table.version()
    run_ts = _to_naive_utc(run_time).isoformat()
    previous_runs = table_version.notes.get("run_times", [])
    if previous_runs and run_ts < previous_runs[-1]:
        if run_ts in previous_runs:
            return
        raise BackdatedRunError(
            f"{run_ts} is before {previous_runs[-1]} in {table.location}."
        )
    dated_df = _with_delivery_day(raw_df, tracking)
    if only_new and table_version.files:
        dated_df = dated_df.union(
            table.read(Files(dated_df.schema, table_version.notes["latest"]))
        )
    latest_files = table.write(
        latest(dated_df, tracking.key, recency=["day", "arrived_at"])
    )
    candidates_df = _build_candidate_versions(
        table.read(latest_files), tracking, run_ts, previous_runs.count(run_ts)
    )
    if table_version.files is None:
        files = table.write(candidates_df)
    else:
        *closed_paths, open_path = table_version.files.paths
        prev_open_df = table.scan(table_version.files.at([open_path]))
        open_files = table.write(
            _upsert_open_versions(prev_open_df, with_load_time(candidates_df), tracking)
        )
        closed_files = table.write(
            _close_superseded_versions(prev_open_df, table.read(open_files), run_ts)
        )
        files = compact_files(
            table, table_version.files.at(closed_paths).plus(closed_files)
        ).plus(open_files)
    table.publish(
        files,
        table_version,
        run_times=[*previous_runs, run_ts],
        latest=latest_files.paths,
        **metadata,
    )


def rebuild_history(
    raw_df: DataFrame, tracking: HistoryConfig, also: Sequence[str] = ()
) -> DataFrame:
    """Rebuild the full history at daily grain, ordering late-arriving records by ingestion date.

    ``also`` lists extra columns to include in each version. Each window partition has at most one
    row per day, regardless of how many raw records the key has.
    """
    key_window = f"OVER (PARTITION BY {tracking.key} ORDER BY day)"
    tracked_struct = f"struct({listed(tracking.tracked)})"
    return (
        daily_states(raw_df, tracking, also)
        .selectExpr(
            "*", f"{tracked_struct} <=> lag({tracked_struct}) {key_window} AS _same"
        )
        .filter("NOT _same")
        .selectExpr("*", "day AS valid_from", f"lead(day) {key_window} AS valid_to")
        .selectExpr("*", "valid_to IS NULL AS is_current")
        .select(*tracking.columns, "valid_from", "valid_to", "is_current", *also)
    )


def daily_states(
    raw_df: DataFrame, tracking: HistoryConfig, also: Sequence[str] = ()
) -> DataFrame:
    """Return the latest record per key and ``day``, dropping records with no parseable date."""
    dated_df = _with_delivery_day(raw_df, tracking, also).filter("day IS NOT NULL")
    return latest(dated_df, [tracking.key, "day"], recency=["arrived_at"])


def _with_delivery_day(
    raw_df: DataFrame, tracking: HistoryConfig, also: Sequence[str] = ()
) -> DataFrame:
    """Drop records with a null key and parse the ``ingestion_date`` partition value into ``day``."""
    columns = [
        *tracking.entity.raw_schema.names,
        f"{parse_date('ingestion_date')} AS day",
        *also,
    ]
    return raw_df.filter(f"{tracking.key} IS NOT NULL").selectExpr(*columns)


def _to_naive_utc(run_time: date) -> datetime:
    if not isinstance(run_time, datetime):
        return datetime.combine(run_time, time())
    return (
        run_time.astimezone(UTC).replace(tzinfo=None) if run_time.tzinfo else run_time
    )


def _build_candidate_versions(
    latest_df: DataFrame, tracking: HistoryConfig, run_ts: str, run_seq: int
) -> DataFrame:
    """Build a candidate open version from the latest record for each key."""
    return latest_df.selectExpr(
        *tracking.columns,
        f"{timestamp_literal(run_ts)} AS valid_from",
        "cast(NULL AS timestamp_ntz) AS valid_to",
        "true AS is_current",
        f"md5({tracking.key} || '|{run_ts}|{run_seq}') AS version_id",
    )


def _upsert_open_versions(
    prev_open_df: DataFrame, candidates_df: DataFrame, tracking: HistoryConfig
) -> DataFrame:
    """Return the open version for each key, using the candidate for new or changed keys."""
    old_df = prev_open_df.selectExpr(tracking.key, "struct(*) AS old")
    new_df = candidates_df.selectExpr(tracking.key, "struct(*) AS new")
    is_unchanged = " AND ".join(
        f"old.{name} <=> new.{name}" for name in tracking.tracked
    )
    version_expr = (
        f"IF({is_unchanged}, coalesce(old, new), coalesce(new, old)) AS version"
    )
    return (
        old_df.join(new_df, tracking.key, "full")
        .selectExpr(version_expr)
        .select("version.*")
    )


def _close_superseded_versions(
    prev_open_df: DataFrame, open_df: DataFrame, run_ts: str
) -> DataFrame:
    """Return the superseded versions, closed at ``run_ts``."""
    superseded_df = prev_open_df.join(open_df, "version_id", "left_anti").select(
        prev_open_df.columns
    )
    return superseded_df.withColumns(
        {"valid_to": F.expr(timestamp_literal(run_ts)), "is_current": F.lit(False)}
    )

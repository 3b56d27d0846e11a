"""Column-level and daily profiles of the raw tables. Each profile scans a table once."""

from pyspark.sql import DataFrame

from staylake.functions.conversions import parse_as_type, parse_date
from staylake.functions.measures import coalesce_zero, safe_divide
from staylake.functions.sketches import estimate_distinct_count, build_sketch
from staylake.functions.sql import listed, literal, aliased_columns
from staylake.operators.frames import create_small_df, union_all
from staylake.schemas import ENTITIES, Entity
from staylake.sources.folders import stored
from staylake.sources.raw import RawReader

# Number of preceding days in the rolling mean used as the daily volume baseline.
_BASELINE_DAYS = 28
# Flag volumes that are above or below the baseline by more than this factor.
_ANOMALY_FACTOR = 2


def count_failed_conversions(raw_reader: RawReader) -> DataFrame:
    """Count failed staging casts per typed column and report the most common invalid value."""

    def conversion_expr(entity: Entity, column: str, data_type: str) -> str:
        return f"""struct(
            '{entity.raw_table}' AS table_name,
            '{column}' AS column_name,
            {column} IS NULL AS is_null,
            IF({parse_as_type(column, data_type)} IS NULL, {column}, NULL) AS failure
        )"""

    def check_conversions(entity: Entity) -> DataFrame:
        structs = listed(
            conversion_expr(entity, *column) for column in entity.typed_columns.items()
        )
        return raw_reader(entity).selectExpr(f"inline(array({structs}))")

    def count_rows_where(condition: str) -> str:
        return coalesce_zero(f"sum(count) FILTER (WHERE {condition})")

    group_keys = ["table_name", "column_name"]
    counts_df = (
        union_all(map(check_conversions, ENTITIES))
        .groupBy(*group_keys, "is_null", "failure")
        .count()
    )
    all_columns_df = create_small_df(
        counts_df.sparkSession,
        [
            (entity.raw_table, column)
            for entity in ENTITIES
            for column in entity.typed_columns
        ],
        "table_name string, column_name string",
    )
    aggregations = aliased_columns(
        null_rows=count_rows_where("is_null"),
        failed_rows=count_rows_where("failure IS NOT NULL"),
        converted_rows=count_rows_where("NOT is_null AND failure IS NULL"),
        commonest_failure="min(IF(failure IS NULL, NULL, struct(-count, failure))).failure",
    )
    return union_all([counts_df, all_columns_df]).groupBy(group_keys).agg(*aggregations)


def profile_columns(raw_reader: RawReader) -> DataFrame:
    """Return null, blank and approximate distinct counts and the max length of each text column."""

    def profile_expr(entity: Entity, column: str) -> str:
        return f"""struct(
            '{entity.raw_table}' AS table_name,
            '{column}' AS column_name,
            count(*) AS total_rows,
            count_if({column} IS NULL) AS null_rows,
            count_if(trim({column}) = '') AS blank_rows,
            max(length({column})) AS max_length,
            {estimate_distinct_count(build_sketch(column))} AS distinct_values
        )"""

    def profile_table(entity: Entity) -> DataFrame:
        structs = listed(profile_expr(entity, column) for column in entity.text_columns)
        return raw_reader(entity).selectExpr(f"inline(array({structs}))")

    return union_all(map(profile_table, ENTITIES))


def profile_daily_volumes(raw_reader: RawReader) -> DataFrame:
    """Report row counts, arrival delays and volume anomalies per table and ingestion date.

    Each table has one row per day from its first ingestion date through the last date on which any
    table received data, so ongoing outages are visible. ``finding`` is 'undated' for rows without
    a parseable date, 'silent' if no rows arrived, 'after_gap' if the previous day had no rows,
    'low' or 'high' relative to the rolling daily mean, and 'usual' otherwise. ``silent_days`` is
    the length of the ongoing or just-ended outage. Window partitions hold one row per day.
    """

    def read_arrivals(entity: Entity) -> DataFrame:
        columns = aliased_columns(
            table_name=f"'{entity.raw_table}'",
            ingestion_date=parse_date("ingestion_date"),
        )
        return raw_reader(entity).select(*columns, "arrived_at")

    delay_days = "datediff(date(arrived_at), ingestion_date)"
    aggregations = aliased_columns(
        delivered_rows="count(*)",
        late_rows=f"count_if({delay_days} > 0)",
        max_delay_days=f"max({delay_days})",
    )
    date_window = "PARTITION BY table_name ORDER BY ingestion_date"
    baseline_window = (
        f"{date_window} RANGE BETWEEN {_BASELINE_DAYS} PRECEDING AND 1 PRECEDING"
    )
    elapsed_days = f"datediff(ingestion_date, min(ingestion_date) OVER ({date_window}))"
    preceding_window = f"{date_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    last_delivery_date = (
        f"max(IF(delivered_rows > 0, ingestion_date, NULL)) OVER ({preceding_window})"
    )
    window_columns = aliased_columns(
        _rows=coalesce_zero(f"sum(delivered_rows) OVER ({baseline_window})"),
        _days=f"least({coalesce_zero(elapsed_days)}, {_BASELINE_DAYS})",
        silent_days=f"datediff(ingestion_date, {last_delivery_date}) - int(delivered_rows > 0)",
    )
    finding = f"""CASE
        WHEN ingestion_date IS NULL THEN 'undated'
        WHEN delivered_rows = 0 THEN 'silent'
        WHEN silent_days > 0 THEN 'after_gap'
        WHEN delivered_rows * _days * {_ANOMALY_FACTOR} < _rows THEN 'low'
        WHEN delivered_rows * _days > _rows * {_ANOMALY_FACTOR} THEN 'high'
        ELSE 'usual'
    END"""
    daily_df = (
        union_all(map(read_arrivals, ENTITIES))
        .groupBy("table_name", "ingestion_date")
        .agg(*aggregations)
    )
    return (
        _fill_missing_dates(stored(daily_df))
        .select("*", *window_columns)
        .select(
            "*",
            *aliased_columns(usual_rows=safe_divide("_rows", "_days"), finding=finding),
        )
        .drop("_rows", "_days")
    )


def _fill_missing_dates(daily_df: DataFrame) -> DataFrame:
    """Add zero-count rows for each table's missing dates.

    A table with no dated rows starts at the earliest date across all tables. An ingestion date
    later than the arrival dates of all its rows does not extend the end of the date range.
    """
    date_bounds = (
        "min(ingestion_date)",
        "max(IF(max_delay_days >= 0, ingestion_date, NULL))",
    )
    start_date, end_date = (
        f"date({literal(bound)})" for bound in daily_df.selectExpr(*date_bounds).first()
    )
    table_names = [(entity.raw_table,) for entity in ENTITIES]
    date_spine_df = (
        union_all(
            [
                daily_df,
                create_small_df(
                    daily_df.sparkSession, table_names, "table_name string"
                ),
            ]
        )
        .groupBy("table_name")
        .agg(*aliased_columns(since=f"coalesce(min(ingestion_date), {start_date})"))
        .filter(f"since <= {end_date}")
        .selectExpr(
            "table_name", f"explode(sequence(since, {end_date})) AS ingestion_date"
        )
    )
    filled_df = union_all(
        [daily_df, date_spine_df.join(daily_df, date_spine_df.columns, "left_anti")]
    )
    return filled_df.fillna(0, ["delivered_rows", "late_rows"])

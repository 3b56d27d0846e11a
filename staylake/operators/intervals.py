"""Temporal joins against SCD Type 2 history tables with contiguous versions per key.

A version is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive, null for the current
version). Joining on the key alone would compare every row with every version of its key. Adding
the calendar month to the join key limits each comparison to one month of versions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.functions.sql import aliased_columns
from staylake.operators.joins import lookup


def explode_months(start_date: str, end_date: str) -> str:
    """Build SQL that explodes an inclusive date range into the first day of each month it spans."""
    start_month = f"trunc({start_date}, 'month')"
    end_month = f"trunc({end_date}, 'month')"
    return f"""explode(CASE
        WHEN {start_month} = {end_month} THEN array({start_month})
        WHEN {start_month} < {end_month} THEN sequence({start_month}, {end_month}, INTERVAL 1 MONTH)
    END)"""


def join_as_of(
    df: DataFrame,
    history_df: DataFrame,
    key: str,
    date_col: str,
    columns: Sequence[str],
) -> DataFrame:
    """Add ``columns`` from the history version valid as of each row's ``date_col``.

    Also adds the version's start as ``version_from``. Added columns are null if no version matches.
    """
    probe_df = _with_current_version_start(df, history_df, key, "left").select(
        "*", *aliased_columns(_month=f"trunc(least({date_col}, _last_change), 'month')")
    )
    is_valid = f"version_from <= {date_col} AND {_is_before(date_col, 'version_to')}"
    joined_df = lookup(
        probe_df,
        _explode_versions_by_month(history_df, key, columns),
        [key, "_month"],
        where=is_valid,
    )
    return joined_df.select(*df.columns, "version_from", *columns)


def split_by_versions(
    intervals_df: DataFrame, history_df: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Split intervals at their key's version boundaries and add each version's ``columns``.

    Date ranges not covered by any version are dropped.
    """
    start_date = "least(valid_from, _last_change)"
    end_date = "least(valid_to - 1, _last_change)"
    probe_df = _with_current_version_start(
        intervals_df, history_df, key, "inner"
    ).select("*", *aliased_columns(_month=explode_months(start_date, end_date)))
    overlap = [
        _is_before("valid_from", "version_to"),
        _is_before("version_from", "valid_to"),
    ]
    # An interval and a version match in every shared month; keep the first to avoid duplicates.
    is_first_month = f"_month = trunc(greatest({start_date}, version_from), 'month')"
    versions_df = _explode_versions_by_month(history_df, key, columns)
    return (
        lookup(
            probe_df,
            versions_df,
            [key, "_month"],
            "inner",
            " AND ".join([*overlap, is_first_month]),
        )
        .withColumn("valid_from", F.greatest("valid_from", "version_from"))
        .withColumn("valid_to", F.least("valid_to", "version_to"))
        .select(*intervals_df.columns, *columns)
    )


def _is_before(date_col: str, end_col: str) -> str:
    """Build a predicate for a date preceding an interval's end, treating a null end as open."""
    return f"({end_col} IS NULL OR {date_col} < {end_col})"


def _explode_versions_by_month(
    history_df: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return one row per version and valid month; current versions get only their start month."""
    months = explode_months("valid_from", "coalesce(valid_to - 1, valid_from)")
    interval_cols = aliased_columns(
        _month=months, version_from="valid_from", version_to="valid_to"
    )
    return history_df.select(key, *interval_cols, *columns)


def _with_current_version_start(
    df: DataFrame, history_df: DataFrame, key: str, how: str
) -> DataFrame:
    """Add the start date of each key's current version. Later lookup dates are clamped to it."""
    last_change_df = history_df.filter("valid_to IS NULL").selectExpr(
        key, "valid_from AS _last_change"
    )
    return lookup(df, last_change_df, key, how)

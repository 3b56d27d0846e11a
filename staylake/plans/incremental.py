"""Incremental merges based on a high-water mark.

An initial load or full refresh (``afresh``) loads all rows. Later runs load only rows whose
``ingestion_date`` is strictly after the high-water mark in the table metadata. This is cheap but
lossy: late, same-day and null-dated rows are skipped, a table with no dates never receives new
rows, and existing rows miss changes to their other inputs. See ``catch_up`` for exact alternatives.
"""

from pyspark.sql import DataFrame

from staylake.functions.sql import literal
from staylake.models.intermediate import ENRICHED_COLUMNS, enrich_latest_bookings
from staylake.operators.merge import upsert
from staylake.plans.arrivals import IncrementalInputs
from staylake.plans.running_totals import update_totals, with_metrics
from staylake.sources.table import Table


def filter_after_high_water_mark(
    table: Table, df: DataFrame, overlap_days: int = 0
) -> DataFrame:
    """Return rows after the table's high-water mark, or all rows if the table does not exist.

    ``overlap_days`` is a lookback window; 1 picks up a second file for the last loaded day.
    """
    if not table.exists():
        return df
    high_water_mark = literal(table.note("mark"))
    return df.filter(
        f"ingestion_date > date_sub(date({high_water_mark}), {overlap_days})"
    )


def merge_new_bookings(
    table: Table,
    bookings: DataFrame,
    listings: DataFrame,
    hosts: DataFrame,
    overlap_days: int = 0,
    afresh: bool = False,
    **notes,
) -> None:
    """Enrich each booking's latest row after the high-water mark and upsert on ``booking_id``."""
    new_bookings = (
        bookings
        if afresh
        else filter_after_high_water_mark(table, bookings, overlap_days)
    )
    batch_df = enrich_latest_bookings(new_bookings, listings, hosts).selectExpr(
        *ENRICHED_COLUMNS
    )
    _merge(table, batch_df, "booking_id", afresh, notes)


def merge_arrived_bookings(table: Table, arrivals: IncrementalInputs, **notes) -> None:
    """Run ``merge_new_bookings`` on new rows only; processed rows cannot pass the filter again."""
    if "stg_bookings" in arrivals.new:
        _, *dimensions = arrivals.whole.values()
        bookings = arrivals.new["stg_bookings"]
        merge_new_bookings(
            table, bookings, *dimensions, afresh=arrivals.afresh, **notes
        )


def merge_arrived_listings(table: Table, arrivals: IncrementalInputs, **notes) -> None:
    """Compute metrics for listings after the high-water mark and upsert on ``listing_id``."""
    totals_files = update_totals(table, arrivals)
    listings = arrivals.new.get(
        "stg_listings", arrivals.whole["stg_listings"].filter("false")
    )
    new_listings = (
        listings if arrivals.afresh else filter_after_high_water_mark(table, listings)
    )
    batch_df = with_metrics(new_listings, table.read(totals_files))
    _merge(
        table,
        batch_df,
        "listing_id",
        arrivals.afresh,
        notes | {"totals": totals_files.paths},
    )


def _merge(
    table: Table, batch_df: DataFrame, key: str, afresh: bool, notes: dict
) -> None:
    """Upsert a batch and advance the high-water mark, scanning only the batch's dates."""
    files = table.write(batch_df)
    previous_mark = literal(None if afresh else table.note("mark"))
    new_mark_expr = f"string(greatest(max(ingestion_date), date({previous_mark})))"
    (high_water_mark,) = table.scan(files).selectExpr(new_mark_expr).first()
    upsert(table, files, key, afresh, mark=high_water_mark, **notes)

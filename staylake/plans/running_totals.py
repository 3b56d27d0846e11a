"""Running counts and sums per listing, so metrics can be computed without rescanning old bookings.

The totals are stored alongside the table's data and their paths are recorded in its metadata, so
both are committed atomically. Each run adds a directory of partial aggregates for its new rows.
"""

from pyspark.sql import DataFrame

from staylake.models.intermediate import (
    aggregate_booking_totals,
    compute_listing_metrics,
    aggregate_review_totals,
)
from staylake.operators.frames import sum_by_key, union_all
from staylake.operators.latest import latest
from staylake.operators.merge import plan_compaction
from staylake.plans.arrivals import IncrementalInputs
from staylake.sources.table import Files, Table


def update_totals(table: Table, inputs: IncrementalInputs) -> Files:
    """Write updated totals; the caller must record their paths as ``totals`` in table metadata.

    If the new rows may include already processed ones, all totals are recomputed.
    """
    is_incremental = inputs.is_exact and not inputs.afresh
    bookings, reviews = (
        inputs.new.get(name, df.filter("false")) if is_incremental else df
        for name, df in inputs.whole.items()
        if name != "stg_listings"
    )
    files = table.write(
        union_all(
            [aggregate_booking_totals(bookings), aggregate_review_totals(reviews)]
        )
    )
    if not is_incremental:
        return files
    retained, to_compact = plan_compaction(
        table, files.at(table.note("totals")).plus(files)
    )
    if not to_compact.paths:
        return retained
    return retained.plus(table.write(sum_by_key(table.read(to_compact), "listing_id")))


def with_metrics(listings: DataFrame, totals: DataFrame) -> DataFrame:
    """Return each listing's latest row with its metrics. Both join sides have one row per key."""
    latest_listings = latest(listings, "listing_id")
    listing_totals = sum_by_key(totals, "listing_id")
    return compute_listing_metrics(
        latest_listings.join(listing_totals, "listing_id", "left")
    )

"""Incremental merges that handle late-arriving data, so each run matches a full refresh.

Only the keys affected by new rows are recomputed, regardless of those rows' dates.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.functions.sql import listed
from staylake.models.catalog import MODELS
from staylake.models.intermediate import ENRICHED_COLUMNS, enrich_latest_bookings
from staylake.operators.frames import union_all
from staylake.operators.joins import semi_join
from staylake.operators.merge import upsert
from staylake.operators.sieve import Sieve
from staylake.plans.arrivals import IncrementalInputs
from staylake.plans.running_totals import update_totals, with_metrics
from staylake.sources.folders import Scratch
from staylake.sources.table import Table


def catch_up_bookings(table: Table, arrivals: IncrementalInputs, **notes) -> None:
    """Upsert new and late-arriving bookings, and re-enrich those whose listing or host changed.

    ``inserted_in`` and ``changed_in`` are the table versions in which a booking was first inserted
    and in which its values last changed. Only new or changed rows are written.
    """
    bookings, listings, hosts = arrivals.whole.values()
    version_cols = dict.fromkeys(
        ("inserted_in", "changed_in"), F.lit(table.version().number + 1)
    )

    def enrich(source_df: DataFrame) -> DataFrame:
        return enrich_latest_bookings(source_df, listings, hosts).withColumns(
            version_cols
        )

    if arrivals.afresh:
        upsert(table, enrich(bookings), "booking_id", afresh=True, **notes)
        return
    with Scratch(table.spark) as scratch:
        affected_df = _find_affected_rows(table, arrivals, scratch)
        source_df = affected_df.select(bookings.columns)
        if "stg_bookings" in arrivals.new:
            source_df = source_df.unionByName(arrivals.new["stg_bookings"])
        upsert(
            table,
            _find_changed_bookings(enrich(source_df), affected_df),
            "booking_id",
            **notes,
        )


def catch_up_listings(table: Table, arrivals: IncrementalInputs, **notes) -> None:
    """Recompute the listings that have a new listing record, booking or review.

    ``computed_in`` is the table version in which a row was last computed. The affected IDs are
    materialized first so that Spark can broadcast them and avoid a shuffle when there are few.
    """
    totals_files = update_totals(table, arrivals)
    version = F.lit(table.version().number + 1)
    listings, totals_df = arrivals.whole["stg_listings"], table.read(totals_files)
    with Scratch(table.spark) as scratch:
        if not arrivals.afresh:
            affected_ids_df = union_all(
                df.select("listing_id") for df in arrivals.new.values()
            )
            ids_df = scratch.keep(affected_ids_df.distinct())
            listings, totals_df = (
                semi_join(df, ids_df, "listing_id") for df in (listings, totals_df)
            )
        batch_df = with_metrics(listings, totals_df).withColumn("computed_in", version)
        upsert(
            table,
            batch_df,
            "listing_id",
            arrivals.afresh,
            totals=totals_files.paths,
            **notes,
        )


def _find_affected_rows(
    table: Table, arrivals: IncrementalInputs, scratch: Scratch
) -> DataFrame:
    """Return the existing rows whose booking, listing or host ID appears in the new input.

    Only new listings and hosts require a lookup, which reads two ID columns. It can safely include
    superseded rows, since a false positive leaves the booking unchanged.
    """
    all_versions_df = table.read(replace(table.version().files, key=()))
    affected_dfs = (
        (
            df
            if name == "stg_bookings"
            else semi_join(all_versions_df, df, MODELS[name].key)
        )
        for name, df in arrivals.new.items()
    )
    ids_df = scratch.keep(
        union_all(df.select("booking_id") for df in affected_dfs).distinct()
    )
    candidates_df = Sieve(ids_df, "booking_id").candidates(table.read())
    return scratch.keep(candidates_df.join(ids_df, "booking_id", "left_semi"))


def _find_changed_bookings(bookings: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return new or changed bookings, carrying over the version numbers that still apply."""
    values = f"struct({listed(ENRICHED_COLUMNS)})"
    timestamps = "struct(created_at, arrived_at)"
    old_struct = f"struct({values} AS enriched, {timestamps} AS delivery, inserted_in, changed_in)"
    version_cols = {
        "inserted_in": F.coalesce("_old.inserted_in", "inserted_in"),
        "changed_in": F.expr(
            f"IF(_old.enriched = {values}, _old.changed_in, changed_in)"
        ),
    }
    return (
        bookings.join(
            existing_df.selectExpr("booking_id", f"{old_struct} AS _old"),
            "booking_id",
            "left",
        )
        .filter(f"NOT (_old.enriched <=> {values} AND _old.delivery <=> {timestamps})")
        .withColumns(version_cols)
        .drop("_old")
    )

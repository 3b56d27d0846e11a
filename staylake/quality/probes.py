"""Evaluate data test expressions, weighting each value by the number of rows it represents."""

import re
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from staylake.functions.sql import listed, literal, aliased_columns
from staylake.models.catalog import ModelCatalog
from staylake.models.intermediate import ENRICHED_COLUMNS
from staylake.models.staging import HAS_BOOKING_KEYS, typed_booking_columns
from staylake.operators.frames import union_all
from staylake.operators.joins import count_matches
from staylake.quality.checks import TableProvider
from staylake.schemas import BOOKINGS

_BOOKING_TABLES = ("raw_bookings", "stg_bookings", "int_bookings_enriched")
_BOOKING_COLUMNS = [name for name in ENRICHED_COLUMNS if name in BOOKINGS.text_columns]
_JOINED_COLUMN_PATTERN = re.compile(
    "|".join([r"\*", *{*ENRICHED_COLUMNS} - {*_BOOKING_COLUMNS}]), re.I
)


class Probe(NamedTuple):
    """A per-row SQL expression and the counter it feeds, identified by ``family`` and ``lane``."""

    family: int
    lane: int
    value: str


def get_scan_group(table: str) -> str:
    """Return the group name shared by tables that can be read in a single scan."""
    return _BOOKING_TABLES[0] if table in _BOOKING_TABLES else table


def evaluate_probes(
    tables: TableProvider, probes: Mapping[str, Sequence[Probe]]
) -> DataFrame:
    """Return ``family``, ``lane``, ``value`` and ``weight`` for each non-null probe result."""
    remaining_probes, result_dfs = dict(probes), []
    if isinstance(tables, ModelCatalog):
        needs_join = any(
            _JOINED_COLUMN_PATTERN.search(p.value)
            for p in remaining_probes.get(_BOOKING_TABLES[-1], [])
        )
        layer_probes = [
            remaining_probes.pop(name, [])
            for name in _BOOKING_TABLES[: -1 if needs_join else None]
        ]
        result_dfs = (
            [_evaluate_booking_probes(tables, *layer_probes)]
            if any(layer_probes)
            else []
        )
    for name, table_probes in remaining_probes.items():
        result_dfs.append(
            _explode_probes(
                tables[name].selectExpr(f"{_probe_values_expr(table_probes)} AS found"),
                table_probes,
                "1L",
            )
        )
    return union_all(result_dfs)


def _evaluate_booking_probes(
    models: ModelCatalog,
    raw_probes: Sequence[Probe],
    staged_probes: Sequence[Probe],
    enriched_probes: Sequence[Probe] = (),
) -> DataFrame:
    """Evaluate raw, staged and enriched booking probes in one scan, without building enriched rows.

    The enrichment joins fan out a booking for each matching listing and host row, so values from
    the booking's own columns are weighted by those match counts instead.
    """
    df = models["raw_bookings"].selectExpr(
        "*", f"{_probe_values_expr(raw_probes)} AS found"
    )
    for columns, probes in (
        (typed_booking_columns(), staged_probes),
        (_BOOKING_COLUMNS, enriched_probes),
    ):
        df = df.selectExpr(*columns, "found")
        values_expr = f"IF({HAS_BOOKING_KEYS}, {_probe_values_expr(probes)}, array())"
        df = df.selectExpr(*df.columns[:-1], f"concat(found, {values_expr}) AS found")
    weight_expr = "1L"
    if enriched_probes:
        df = count_matches(df, models["stg_listings"], "listing_id", "listing_rows")
        df = count_matches(df, models["stg_hosts"], "host_id", "host_rows")
        weight_expr = f"IF(at < {len(raw_probes) + len(staged_probes)}, 1L, listing_rows * host_rows)"
    return _explode_probes(
        df, [*raw_probes, *staged_probes, *enriched_probes], weight_expr
    )


def _probe_values_expr(probes: Sequence[Probe]) -> str:
    return f"array({listed(probe.value for probe in probes)})"


def _explode_probes(
    df: DataFrame, probes: Sequence[Probe], weight_expr: str
) -> DataFrame:
    families, lanes, _ = zip(*probes)
    probe_columns = aliased_columns(
        family=f"{literal(families)}[at]",
        lane=f"{literal(lanes)}[at]",
        weight=weight_expr,
    )
    # With plain posexplode, Spark would infer a filter that evaluates every value a second time.
    exploded_df = df.selectExpr("*", "posexplode_outer(found) AS (at, value)")
    return exploded_df.filter("value IS NOT NULL").select(*probe_columns, "value")

"""Detection of unprocessed input from file listings and load numbers, without scanning rows."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Row

from staylake.functions.sql import aliased_columns
from staylake.models.catalog import MODELS, RAW_TABLES, ModelCatalog
from staylake.operators.frames import union_all
from staylake.sources.raw import RawReader
from staylake.sources.table import Table


class IncrementalInputs(NamedTuple):
    """The inputs of one run, keyed by raw table or staging model name.

    Attributes:
        whole: All rows of each input.
        new: Rows not processed by earlier runs, for each input that may have any.
        afresh: Whether this is a full refresh, in which all rows are new.
        is_exact: Whether ``new`` has only unprocessed rows. May be false after a file is replaced.
        position: The checkpoint to save in the table's metadata for the next run.
    """

    whole: dict[str, DataFrame]
    new: dict[str, DataFrame]
    afresh: bool
    is_exact: bool
    position: dict


def find_incremental_inputs(
    table: Table, reader: RawReader, inputs: Sequence[str], afresh: bool = False
) -> IncrementalInputs:
    """Find the input added since the table's last checkpoint, or all input if there is none.

    The source file listing is stored as Parquet alongside the table's data. No data rows are read,
    so records with old or tied arrival timestamps are still detected as new.
    """
    entities = {
        n: RAW_TABLES[MODELS[n].inputs[0] if n in MODELS else n] for n in inputs
    }
    manifest = table.write(reader.listing(entities.values()))
    catalog = ModelCatalog(reader)
    full_inputs = {name: catalog[name] for name in inputs}
    last_checkpoint = None if afresh else table.note("position")
    changed_files = _diff_file_listings(
        earlier=table.read(
            manifest.at([last_checkpoint["listing"]]) if last_checkpoint else manifest
        ),
        listed=table.read(manifest),
        later=reader.listing(entities.values()),
    )
    # A file that landed after the listing may be read in this run and reprocessed in the next.
    is_listing_stable = all(file.listed == file.later for file in changed_files)
    checkpoint = reader.position() | {
        "listing": manifest.paths[0],
        "is_exact": is_listing_stable,
    }
    if not last_checkpoint:
        return IncrementalInputs(
            full_inputs, full_inputs, afresh=True, is_exact=True, position=checkpoint
        )
    new_inputs = {}
    for name, entity in entities.items():
        entity_files = (file for file in changed_files if file.entity == entity.name)
        new_paths = [
            file.path for file in entity_files if file.listed and not file.earlier
        ]
        if (df := reader.since(entity, last_checkpoint, new_paths)) is not None:
            new_inputs[name] = MODELS[name].build(df) if name in MODELS else df
    has_missing_files = any(file.earlier and not file.listed for file in changed_files)
    is_exact = (
        last_checkpoint["is_exact"]
        and reader.extends(last_checkpoint)
        and not has_missing_files
    )
    return IncrementalInputs(
        full_inputs, new_inputs, afresh=False, is_exact=is_exact, position=checkpoint
    )


def _diff_file_listings(**listings: DataFrame) -> list[Row]:
    """Return the files missing from at least one listing, with a presence flag per listing."""
    tagged_df = union_all(
        df.selectExpr("*", f"'{name}' AS _in") for name, df in listings.items()
    )
    flags = aliased_columns(**{name: f"bool_or(_in = '{name}')" for name in listings})
    presence_df = tagged_df.groupBy(tagged_df.columns[:-1]).agg(*flags)
    return presence_df.filter(f"NOT ({' AND '.join(listings)})").collect()

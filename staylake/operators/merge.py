"""Merge-on-read table updates whose cost is proportional to the batch size.

A merge writes its batch to a new directory without reading existing data, and the new rows
supersede older ones at read time. Once there are many directories, the newest are compacted. An
older directory is included only if it is no larger than all newer ones combined, which keeps
write amplification logarithmic.
"""

import math
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from staylake.functions.sql import listed
from staylake.operators.frames import Key, key_columns
from staylake.sources.table import Files, Table, Version

# Compaction is skipped up to this many directories. Affects performance only.
MAX_LOOSE_FOLDERS = 8
# Approximate size of each compacted file.
_TARGET_FILE_BYTES = 16 << 20


class DuplicateKeyError(ValueError):
    """Raised when a key that must be unique has duplicates."""


def require_unique(rows: DataFrame, key: Key, label: str) -> int:
    """Validate that the key is unique and return the row count."""
    columns = key_columns(key)
    counts_df = rows.groupBy(columns).count()
    key_count, duplicate_count = counts_df.selectExpr(
        "count(*)", "count_if(count > 1)"
    ).first()
    if duplicate_count:
        key_json = f"to_json(struct({listed(columns)}))"
        (example,) = counts_df.filter("count > 1").selectExpr(key_json).first()
        raise DuplicateKeyError(
            f"{label} repeats {duplicate_count} of its keys, such as {example}."
        )
    return key_count


def upsert(
    table: Table, batch: DataFrame | Files, key: Key, afresh: bool = False, **notes
) -> Version:
    """Upsert a batch, replacing rows with matching keys and inserting the rest.

    The batch may be files already written by the table. A batch with duplicate keys is rejected as
    ambiguous. ``afresh`` drops all existing rows. The new version's metadata records the batch
    paths (``batch``) and row count (``taken``). An empty incremental batch with no metadata
    changes does not create a new version.
    """
    base = table.version()
    batch_files = batch if isinstance(batch, Files) else table.write(batch)
    row_count = require_unique(
        table.scan(batch_files), key, f"The batch for {table.location}"
    )
    files = replace(batch_files, key=tuple(key_columns(key)))
    if base.files and not afresh:
        if row_count == 0 and notes.items() <= base.notes.items():
            return base
        files = (
            compact_files(table, base.files.plus(files)) if row_count else base.files
        )
    return table.publish(
        files, base, taken=row_count, batch=list(batch_files.paths), **notes
    )


def replace_groups(
    table: Table, rows: DataFrame | Files, key: Key, order: Sequence[str] = (), **notes
) -> Version:
    """Replace all existing rows for each key in ``rows``.

    With ``order``, each key has one row, which replaces only a row that is lower in those columns.
    """
    base = table.version()
    batch_files = rows if isinstance(rows, Files) else table.write(rows)
    files = replace(batch_files, key=tuple(key_columns(key)), order=tuple(order))
    files = compact_files(table, base.files.plus(files)) if base.files else files
    return table.publish(files, base, **notes)


def append(table: Table, rows: DataFrame, **notes) -> Version:
    """Append rows to the table and publish a new version."""
    base, files = table.version(), table.write(rows)
    files = compact_files(table, base.files.plus(files)) if base.files else files
    return table.publish(files, base, **notes)


def compact_files(table: Table, files: Files) -> Files:
    """Compact eligible directories into one and return the resulting file set."""
    retained, to_compact = plan_compaction(table, files)
    if not to_compact.paths:
        return files
    num_partitions = math.ceil(
        sum(map(table.bytes_in, to_compact.paths)) / _TARGET_FILE_BYTES
    )
    return files.at(
        [
            *retained.paths,
            *table.write(table.scan(to_compact).coalesce(max(num_partitions, 1))).paths,
        ]
    )


def plan_compaction(table: Table, files: Files) -> tuple[Files, Files]:
    """Split the file set into older directories to retain and newer ones to compact."""
    split_index = len(files.paths)
    if split_index > MAX_LOOSE_FOLDERS:
        sizes = [table.bytes_in(path) for path in files.paths]
        split_index = next(
            (i for i in range(split_index - 1) if sizes[i] <= sum(sizes[i + 1 :])),
            split_index,
        )
    return files.at(files.paths[:split_index]), files.at(files.paths[split_index:])

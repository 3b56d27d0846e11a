"""Idempotent sinks that apply micro-batches to tables exactly once.

Spark may replay the last batch after a restart. Each table records its last batch ID in the same
atomic commit that publishes the batch's rows, so replays can be detected and skipped.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from staylake.operators.frames import sum_by_key
from staylake.operators.merge import append
from staylake.sources.table import Table


def state_table(table: Table, name: str) -> Table:
    """Return a state table private to the job that writes ``table``."""
    return Table(table.spark, f"{table.location}/state/{name}")


def is_batch_applied(table: Table, batch_id: int) -> bool:
    """Return whether the batch has already been applied to the table."""
    return table.note("batch_id", -1) >= batch_id


def create_idempotent_writer(
    stream_df: DataFrame, table: Table, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Create a writer that calls ``process_batch`` for each batch not yet applied to the table.

    ``process_batch`` must write to that table last and record ``batch_id`` there. The checkpoint is
    stored in the table's directory because neither is valid without the other.
    """

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        if not is_batch_applied(table, batch_id):
            process_batch(batch_df, batch_id)

    writer = stream_df.writeStream.option(
        "checkpointLocation", f"{table.location}/checkpoint"
    )
    return writer.foreachBatch(process_batch_once)


def append_once(table: Table, df: DataFrame, batch_id: int) -> None:
    """Append a batch's rows unless the batch has already been applied."""
    if not is_batch_applied(table, batch_id):
        append(table, df, batch_id=batch_id)


def accumulate_totals(
    table: Table, delta_df: DataFrame, key_columns: Sequence[str], batch_id: int
) -> None:
    """Add a batch's measures (all non-key columns) to a small table of running totals."""
    if is_batch_applied(table, batch_id):
        return
    combined_df = table.read().unionByName(delta_df) if table.exists() else delta_df
    table.replace(sum_by_key(combined_df, key_columns), batch_id=batch_id)

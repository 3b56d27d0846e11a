"""Test helpers for inspecting Spark physical plans and I/O metrics."""

import re
from contextlib import contextmanager
from types import SimpleNamespace
from unittest.mock import patch

from pyspark.sql import DataFrame, DataFrameWriter


def get_formatted_plan(df: DataFrame) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def collect_physical_plans(query, *args) -> str:
    """Return the physical plans of a query's intermediate Parquet writes and its final result."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def record_plan_and_write(writer, *write_args, **write_kwargs):
        plans.append(get_formatted_plan(writer._df))
        original_parquet(writer, *write_args, **write_kwargs)

    with patch.object(DataFrameWriter, "parquet", record_plan_and_write):
        plans.append(get_formatted_plan(query(*args)))
    return "\n".join(plans)


def count_table_scans(table: str, plans: str) -> int:
    return len(re.findall(rf"Location: .*/{table}\.parquet", plans))


@contextmanager
def counting_rows(spark):
    """Collect I/O metrics for the Spark jobs run in the block. The metrics are populated on exit.

    ``read`` and ``written`` count rows read from and written to files. ``shuffled`` and
    ``shuffled_bytes`` count shuffle write records and bytes.
    """

    def iter_stages():
        jvm_context = spark.sparkContext._jsc.sc()
        jvm_context.listenerBus().waitUntilEmpty()
        empty_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stages_newest_first = (
            jvm_context.statusStore()
            .stageList(None, False, False, empty_quantiles, None)
            .iterator()
        )
        while stages_newest_first.hasNext():
            yield stages_newest_first.next()

    metrics = SimpleNamespace(read=0, written=0, shuffled=0, shuffled_bytes=0)
    baseline_stage_id = next(iter_stages()).stageId()
    yield metrics
    for stage in iter_stages():
        if stage.stageId() <= baseline_stage_id:
            return
        metrics.read += stage.inputRecords()
        metrics.written += stage.outputRecords()
        metrics.shuffled += stage.shuffleWriteRecords()
        metrics.shuffled_bytes += stage.shuffleWriteBytes()

"""Helpers for creating a Spark session and running independent jobs on it concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# These settings are optional. Without them, file arrival times use the session's own time zone.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A full run generates several hundred classes, and every later run or batch reuses them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session, leaving the master and resource settings to ``spark-submit``."""
    builder = SparkSession.builder.appName("staylake")
    return builder.config(map=SETTINGS | (settings or {})).getOrCreate()


def get_local_session(
    cores: int, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a local session sized for tables of a few megabytes to a few gigabytes."""
    local_settings = {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": "8g",
        "spark.driver.extraJavaOptions": "-Xms4g -XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.files.openCostInBytes": "512k",
    }
    return get_session(local_settings | (settings or {}))


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently to improve cluster utilisation.

    Waits for all actions to finish before raising the first failure.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``action`` to each item concurrently."""
    return run_concurrently(spark, *(partial(action, item) for item in items))

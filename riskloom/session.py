"""SparkSession configuration and helpers for running independent Spark actions concurrently."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

DEFAULT_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}
MAX_CONCURRENT_ACTIONS = 8
ARROW_BATCH_BYTES = 2 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


def create_session(
    name: str, master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to ``spark-submit``.

    In local mode, use one shuffle partition per core unless the partition count is explicitly configured.
    """
    builder = SparkSession.builder.appName(name).config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    context = spark.sparkContext
    if context.master.startswith("local") and not context.getConf().contains(
        _PARTITIONS_SETTING
    ):
        spark.conf.set(_PARTITIONS_SETTING, context.defaultParallelism)
    return spark


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get(_PARTITIONS_SETTING))


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python workers, unless a limit is already configured."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, ARROW_BATCH_BYTES)


@cache
def exempt_modules_from_collection() -> None:
    """Exclude loaded objects from GC: a reused worker's full GC after each task can take longer than a short task."""
    gc.freeze()


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``action`` to the items concurrently so their jobs share the cluster. Return results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently and return their results in input order."""
    return map_concurrently(spark, lambda action: action(), actions)

"""Helpers for reading input tables as streams and running queries with the ``availableNow`` trigger."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from riskloom.sources import files
from riskloom.sources.schemas import SCHEMAS
from riskloom.sources.store import KeyedTable
from riskloom.sources.tables import read_table, table_path
from riskloom.sources.workspace import new_scratch_path

REPLAY_BATCHES = 3
MAX_BATCH_BYTES = 64 << 30

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    table_name: str,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream Parquet files from a folder using the declared schema of an input table.

    Each micro-batch reads at most ``max_batch_bytes``, or a single file if that file exceeds the limit.
    """
    return (
        spark.readStream.schema(SCHEMAS[table_name])
        .option("maxBytesPerTrigger", max_batch_bytes)
        .parquet(path)
    )


def replay_table(
    spark: SparkSession, folder: str, table_name: str, batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay an input table in at least ``batches`` size-limited micro-batches, to backfill a streaming job.

    The table is read in place unless it has fewer than ``batches`` files, in which case it is first copied into
    smaller files.
    """
    df = read_table(spark, folder, table_name)
    path = table_path(folder, table_name)
    if len(df.inputFiles()) < batches:
        path = new_scratch_path(spark, "replay")
        df.write.option("maxRecordsPerFile", math.ceil(df.count() / batches)).parquet(
            path
        )
    return read_parquet_stream(
        spark,
        path,
        table_name,
        min(math.ceil(files.total_bytes(spark, path) / batches), MAX_BATCH_BYTES),
    )


def run_available_now(writer: DataStreamWriter, output_path: str) -> None:
    """Process all data that has arrived since the last run for ``output_path``, then stop.

    State grows with the number of applicants, so it is kept off-heap in RocksDB unless the session configures another
    state store provider.
    """
    conf = SparkSession.active().conf
    if conf.get(_STATE_STORE_SETTING, None) is None:
        conf.set(_STATE_STORE_SETTING, _ROCKSDB_STATE_STORE_PROVIDER)
    query = (
        writer.option("checkpointLocation", f"{output_path}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def make_upsert_handler(table: KeyedTable) -> Callable[[DataFrame, int], None]:
    """Return a ``foreachBatch`` handler that upserts into ``table``.

    Rows must hold running totals rather than deltas, which makes replaying a micro-batch idempotent.
    """
    return lambda batch_df, batch_id: table.upsert(batch_df, progress=batch_id)

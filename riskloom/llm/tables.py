"""Read corpus tables and materialize intermediate tables so that they survive executor loss."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from riskloom.sources.tables import table_path
from riskloom.sources.workspace import new_scratch_path


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``pages`` or ``embeddings``, inferring the schema from the Parquet files."""
    return spark.read.parquet(table_path(folder, name))


def stored(
    df: DataFrame, purpose: str, parquet_options: Mapping[str, str] | None = None
) -> DataFrame:
    """Materialize a DataFrame as Parquet in the shared scratch folder and read it back.

    Unlike a checkpoint this is columnar, so later scans benefit from column pruning.
    """
    path = new_scratch_path(df.sparkSession, purpose)
    df.write.options(**parquet_options or {}).parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)

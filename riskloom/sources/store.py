"""Crash-safe output storage.

Spark writes the data to a new folder, which is then committed by publishing a small version record. Readers use the
latest version, so they never see a partial write. Nothing is deleted: cleanup of superseded folders is left to the
storage retention policy. Concurrent writes to the same output are not supported.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from riskloom.functions import sql
from riskloom.sources import files
from riskloom.sources.csv_files import read_exported_csv, write_csv
from riskloom.sources.workspace import materialize

NUM_BUCKETS = 16

_SCHEMA_FILE = "_schema.json"


class Versions:
    """An append-only log of immutable JSON records in a folder, with versions numbered from 1."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._highest_seen = 0

    def numbers(self) -> list[int]:
        """Return the published version numbers in ascending order."""
        matches = (
            re.fullmatch(r"version-(\d+)\.json", name)
            for name in files.list_names(self.spark, self.folder)
        )
        return sorted(int(match[1]) for match in matches if match)

    def read(self, version: int) -> dict[str, Any]:
        """Read the record for the given version."""
        return json.loads(files.read_bytes(self.spark, self._path(version)))

    def latest(self) -> dict[str, Any] | None:
        """Return the latest record, or None if the log is empty."""
        version = self._highest()
        return self.read(version) if version else None

    def current(self) -> dict[str, Any]:
        """Return the latest record, raising FileNotFoundError if the log is empty."""
        record = self.latest()
        if record is None:
            raise FileNotFoundError(f"Nothing is published in {self.folder}")
        return record

    def publish(self, record: Mapping[str, Any]) -> int:
        """Write a record as the next version and return its version number."""
        version = self._highest() + 1
        files.create_file(self.spark, self._path(version), json.dumps(record).encode())
        return version

    def _highest(self) -> int:
        """Return the latest version number, or 0 if the log is empty.

        The last version seen is cached to avoid listing the folder again, since a long-running search or stream can
        write thousands of records.
        """
        self._highest_seen = self._highest_seen or max(self.numbers(), default=0)
        while files.exists(self.spark, self._path(self._highest_seen + 1)):
            self._highest_seen += 1
        return self._highest_seen

    def _path(self, version: int) -> str:
        return f"{self.folder}/version-{version:06d}.json"


class StoredTable:
    """A versioned Parquet table, stored with its schema and fully replaced on each write."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._versions = Versions(spark, f"{path}/_versions")

    def replace(
        self, df: DataFrame, parquet_options: Mapping[str, str] | None = None
    ) -> None:
        """Replace the table contents with ``df``."""
        part_name = _generate_part_name()
        df.write.options(**parquet_options or {}).parquet(f"{self.path}/{part_name}")
        self._versions.publish({"schema": df.schema.jsonValue(), "parts": [part_name]})

    def read(self) -> DataFrame:
        """Read the current version of the table."""
        metadata = self._versions.current()
        return self.spark.read.schema(StructType.fromJson(metadata["schema"])).parquet(
            self._folder_of(metadata)
        )

    def location(self) -> str:
        """Return the data folder of the current version, for external readers."""
        return self._folder_of(self._versions.current())

    def publish_view(self, name: str) -> None:
        """Create or replace a catalog view, such as ``risk.features_df``, over the current Parquet files."""
        quoted_name = ".".join(map(sql.quoted, name.split(".")))
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {quoted_name} AS SELECT * FROM parquet.{sql.quoted(self.location())}"
        )

    def _folder_of(self, metadata: Mapping[str, Any]) -> str:
        return f"{self.path}/{metadata['parts'][-1]}"


class CsvExport:
    """A folder containing only the latest export, so any CSV reader can load it directly.

    Each export is written to a sibling staging folder and renamed into place once complete. The previous export is
    kept as ``<path>.superseded-*``. Writing fails if the path exists and is not an export. With ``compressed``, the
    files are written as ``*.csv.gz``.
    """

    def __init__(self, spark: SparkSession, path: str, compressed: bool = False):
        self.spark = spark
        self.path = path.rstrip("/")
        self.compressed = compressed

    def replace(self, df: DataFrame) -> None:
        """Replace the current export with ``df``."""
        path_exists = files.exists(self.spark, self.path)
        if path_exists and not files.exists(self.spark, f"{self.path}/{_SCHEMA_FILE}"):
            raise FileExistsError(f"{self.path} exists and is not an export")
        staging_path = f"{self.path}.draft-{uuid.uuid4().hex}"
        write_csv(df, staging_path, self.compressed)
        files.create_file(
            self.spark, f"{staging_path}/{_SCHEMA_FILE}", df.schema.json().encode()
        )
        if path_exists:
            files.rename(
                self.spark, self.path, f"{self.path}.superseded-{uuid.uuid4().hex}"
            )
        files.rename(self.spark, staging_path, self.path)

    def read(self) -> DataFrame:
        """Read the current export using its stored schema."""
        schema = json.loads(files.read_bytes(self.spark, f"{self.path}/{_SCHEMA_FILE}"))
        return read_exported_csv(self.spark, self.path, StructType.fromJson(schema))


class KeyedTable:
    """A table with one row per key that supports upserts.

    Rows are hash-partitioned into buckets on ``bucket_by``, which must be the key or a column that never changes for a
    given key. Upserts are copy-on-write: each affected bucket is merged with the updates and rewritten as one folder of
    plain Parquet. Other buckets are neither read nor written. The first upsert fixes the number of buckets.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        buckets: int = NUM_BUCKETS,
        bucket_by: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.key = key
        self.buckets = buckets
        self.bucket_by = bucket_by or key
        self._versions = Versions(spark, f"{path}/_versions")

    def progress(self) -> Any:
        """Return the input progress marker committed by the last upsert, or None."""
        return (self._versions.latest() or {}).get("progress")

    def upsert(self, updates_df: DataFrame, progress: Any) -> None:
        """Insert or replace rows, committing ``progress`` with them so the writer can track processed input."""
        metadata = self._versions.latest() or {
            "schema": updates_df.schema.jsonValue(),
            "folders": [None] * self.buckets,
        }
        merged_df = updates_df
        if any(metadata["folders"]):
            updates_df = materialize(updates_df)
            existing_df = self._rows(metadata, self._touched(metadata, updates_df))
            keys_df = updates_df.select(col(self.key).alias("_changed"))
            merged_df = existing_df.join(
                keys_df, col(self.key).eqNullSafe(col("_changed")), "left_anti"
            ).unionByName(updates_df)
        for bucket, folder in self._write(metadata, merged_df).items():
            metadata["folders"][bucket] = folder
        self._versions.publish({**metadata, "progress": progress})

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally filtered to the ``bucket_by`` values in ``matching``."""
        metadata = self._versions.current()
        if matching is None:
            return self._rows(metadata, range(len(metadata["folders"])))
        df = self._rows(metadata, self._touched(metadata, matching))
        return df.join(matching, self.bucket_by, "left_semi").select(
            *map(sql.quoted, df.columns)
        )

    def _bucket(self, metadata: Mapping[str, Any]) -> Column:
        return pmod(
            xxhash64(col(self.bucket_by).cast("string")), lit(len(metadata["folders"]))
        )

    def _touched(self, metadata: Mapping[str, Any], df: DataFrame) -> list[int]:
        return [
            bucket
            for (bucket,) in df.select(self._bucket(metadata)).distinct().collect()
        ]

    def _write(self, metadata: Mapping[str, Any], df: DataFrame) -> dict[int, str]:
        part_name = _generate_part_name()
        bucketed_df = df.withColumn("_bucket", self._bucket(metadata))
        bucketed_df.hint("rebalance", "_bucket").write.partitionBy("_bucket").parquet(
            f"{self.path}/{part_name}"
        )
        bucket_folders = (
            name
            for name in files.list_names(self.spark, f"{self.path}/{part_name}")
            if name.startswith("_bucket=")
        )
        return {
            int(name.removeprefix("_bucket=")): f"{part_name}/{name}"
            for name in bucket_folders
        }

    def _rows(self, metadata: Mapping[str, Any], buckets: Iterable[int]) -> DataFrame:
        folders = filter(None, (metadata["folders"][bucket] for bucket in buckets))
        reader = self.spark.read.schema(StructType.fromJson(metadata["schema"]))
        return reader.parquet(*(f"{self.path}/{folder}" for folder in folders))


def _generate_part_name() -> str:
    return f"data-{uuid.uuid4().hex}"

"""Audit replicas of a WARC archive using Merkle trees.

Each leaf is a record. The levels above are increasingly wide offset ranges within a file, then files, file buckets and
the root. Each node hashes the sorted locations and digests of its children. An audit compares the roots and descends
only into mismatched nodes, so its cost scales with the amount of corruption rather than the size of the archive.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_list,
    get,
    lit,
    pmod,
    posexplode,
    sha2,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from riskloom.llm.tables import stored
from riskloom.llm.warc import partition_and_sort_ranges, read_ranges
from riskloom.sources.workspace import materialize

RANGE_BYTES = (64 << 10, 16 << 20)
NUM_FILE_BUCKETS = 4096
MAX_BROADCAST_BRANCHES = 100_000

_LOCATION_COLUMNS = ["file", "offset"]
_LEAF_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "sha256": pa.binary(),
    }
)
_LEAVES_PER_BATCH = 10_000


@dataclass(frozen=True)
class MerkleTree:
    """One DataFrame of ``file``, ``offset``, ``length`` and ``sha256`` per level, ordered from leaves to root."""

    levels: tuple[DataFrame, ...]

    @classmethod
    def of_manifest(cls, manifest: DataFrame) -> MerkleTree:
        """Build the expected tree from the manifest, without reading any archive files."""
        return cls._above(_get_manifest_records(manifest))

    @classmethod
    def of_replica(cls, manifest: DataFrame, folder: str) -> MerkleTree:
        """Build a tree from the current contents of the manifest's files in ``folder``.

        Record boundaries come from the manifest, so a malformed record cannot hide the records after it.
        Trailing bytes after a file's last record form an extra leaf, and a record with no bytes has no leaf.
        """
        records = _get_manifest_records(manifest).drop("sha256")
        trailing_ranges = records.groupBy("file").agg(
            F.max(col("offset") + col("length")).alias("offset")
        )
        ranges = partition_and_sort_ranges(
            records.unionByName(trailing_ranges, allowMissingColumns=True)
        )
        return cls._above(
            ranges.mapInArrow(
                functools.partial(_hash_ranges, folder), from_arrow_schema(_LEAF_SCHEMA)
            )
        )

    @classmethod
    def _above(cls, leaves: DataFrame) -> MerkleTree:
        levels = [stored(leaves, "merkle-leaves")]
        children = array_sort(collect_list(struct(*_LEAF_SCHEMA.names)))
        digest = unhex(sha2(to_json(children), 256)).alias("sha256")
        for parent in _parent_locations():
            nodes = (
                levels[-1]
                .groupBy(parent.alias("parent"))
                .agg(F.sum("length").alias("length"), digest)
            )
            levels.append(
                stored(nodes.select("parent.*", "length", "sha256"), "merkle-level")
            )
        return cls(tuple(levels))

    def root(self) -> str | None:
        """Return the root hex digest, or None if the archive is empty."""
        return next((row.sha256.hex() for row in self.levels[-1].collect()), None)


def audit_replicas(trees: Mapping[str, MerkleTree]) -> DataFrame:
    """Compare the trees and return one row per damaged record and replica.

    The output columns are ``replica``, ``file``, ``offset``, ``length``, ``problem`` and ``intact_in``.

    The majority version is treated as correct, and ``intact_in`` lists the trees that have it, which may include the
    manifest's tree. ``problem`` is ``altered``, ``truncated``, ``missing`` or ``unexpected``. If no version has a
    majority, every tree gets a ``disputed`` row. Identical or empty archives produce no rows. Manifest rows with a
    null file, offset or length are ignored, as are duplicate rows and extra columns.
    """
    if len(trees) < 2:
        raise ValueError("An audit needs at least two trees")
    replica_names = list(trees)

    def diff_level(
        level: int, parent_key: Column | None = None, branches: DataFrame | None = None
    ) -> DataFrame:
        replica_dfs = (
            tree.levels[level].withColumn("replica", lit(name))
            for name, tree in trees.items()
        )
        nodes = functools.reduce(DataFrame.unionByName, replica_dfs)
        if branches is not None:
            nodes = nodes.join(branches, parent_key == col("branch"), "left_semi")
        versions = [
            F.max(when(col("replica") == name, struct("length", "sha256")))
            for name in replica_names
        ]
        node_versions = nodes.groupBy(*_LOCATION_COLUMNS).agg(
            array(*versions).alias("versions")
        )
        return materialize(node_versions.where(F.size(array_distinct("versions")) > 1))

    mismatches = diff_level(-1)
    for level, parent in reversed(list(enumerate(_parent_locations()))):
        count = mismatches.count()
        if not count:
            break
        branches = mismatches.select(struct(*_LOCATION_COLUMNS).alias("branch"))
        mismatches = diff_level(
            level,
            parent,
            broadcast(branches) if count <= MAX_BROADCAST_BRANCHES else branches,
        )
    return _classify_damaged_records(mismatches, replica_names)


def _parent_locations() -> list[Column]:
    """Return the parent location expression for each level below the root."""
    file, offset = col("file"), col("offset")
    keys = [(file, offset - offset % size) for size in RANGE_BYTES]
    keys += [
        (file, lit(0)),
        (lit(""), pmod(xxhash64(file), lit(NUM_FILE_BUCKETS))),
        (lit(""), lit(0)),
    ]
    return [
        struct(name.alias("file"), start.cast("bigint").alias("offset"))
        for name, start in keys
    ]


def _get_manifest_records(manifest: DataFrame) -> DataFrame:
    records = manifest.select(
        "file", col("offset").cast("bigint"), col("length").cast("bigint"), "sha256"
    )
    return records.dropna(subset=[*_LOCATION_COLUMNS, "length"]).distinct()


def _hash_ranges(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_leaves() -> Iterator[tuple]:
        for name, offset, chunks in read_ranges(folder, batches):
            digest, length = hashlib.sha256(), 0
            for chunk in chunks:
                digest.update(chunk)
                length += len(chunk)
            if length:
                yield name, offset, length, digest.digest()

    leaves = iter_leaves()
    while rows := list(islice(leaves, _LEAVES_PER_BATCH)):
        yield pa.record_batch(list(zip(*rows)), schema=_LEAF_SCHEMA)


def _classify_damaged_records(
    mismatches: DataFrame, replica_names: list[str]
) -> DataFrame:
    versions = col("versions")
    replicas = lit(replica_names)

    def matching_replicas(version: Column) -> Column:
        return F.filter(replicas, lambda _, index: versions[index].eqNullSafe(version))

    majority = F.filter(
        versions,
        lambda version: 2 * F.size(matching_replicas(version)) > len(replica_names),
    )
    exploded = mismatches.select(
        "*", majority.alias("majority"), posexplode("versions").alias("place", "found")
    )
    actual = col("found")
    expected = get("majority", 0)
    has_majority = F.size("majority") > 0
    problem = (
        when(~has_majority, "disputed")
        .when(actual.isNull(), "missing")
        .when(expected.isNull(), "unexpected")
        .when(actual["length"] < expected["length"], "truncated")
        .otherwise("altered")
    )
    return exploded.where(~has_majority | ~actual.eqNullSafe(expected)).select(
        replicas[col("place")].alias("replica"),
        *_LOCATION_COLUMNS,
        coalesce(expected["length"], actual["length"]).alias("length"),
        problem.alias("problem"),
        when(has_majority, matching_replicas(expected))
        .otherwise(array())
        .alias("intact_in"),
    )

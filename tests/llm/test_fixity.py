"""Test writing, reading and auditing WARC archives, using synthetic pages and simulated corruption."""

import gzip
import random
import shutil
from datetime import UTC, datetime
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit

from riskloom.llm.fixity import MerkleTree, audit_replicas
from riskloom.llm.warc import read_archive, write_archive
from tests.llm.support import PAGE_SCHEMA, generate_text, table
from tests.support import collect_sorted_rows

CAPTURE_TIME = datetime(2024, 5, 6, tzinfo=UTC)
PAGES = [
    (n, f"https://site.example/{n}", f"<p>{generate_text(n, 600)}") for n in range(300)
]
PAGES += [
    PAGES[0],
    (300, "https://site.example/é", random.Random(0).randbytes(1_500_000).hex()),
]
PAGES += [
    (301, "https://site.example/", "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n")
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("archive")
    pages_df = table(
        spark, [*PAGES, (None, None, None), (302, "a b\r\nX: y", "")], PAGE_SCHEMA
    ).withColumn("offset", lit(1))
    manifest_df = write_archive(
        pages_df.coalesce(2), str(folder), CAPTURE_TIME, file_bytes=150_000
    )
    trees = {
        "manifest": MerkleTree.of_manifest(manifest_df),
        "good": MerkleTree.of_replica(manifest_df, str(folder)),
    }
    return SimpleNamespace(folder=folder, manifest=manifest_df, trees=trees)


def test_archive_round_trip(spark, archive):
    expected_df = table(
        spark,
        [*PAGES, (None, "about:blank", ""), (302, "a%20b%0D%0AX:%20y", "")],
        PAGE_SCHEMA,
    )
    assert collect_sorted_rows(
        read_archive(archive.manifest, str(archive.folder))
    ) == collect_sorted_rows(expected_df)
    contents = [gzip.decompress(path.read_bytes()) for path in archive.folder.iterdir()]
    assert all(
        content.startswith(b"WARC/1.1\r\n") and content.endswith(b"\r\n\r\n")
        for content in contents
    )
    assert (
        sum(
            content.count(b"WARC-Date: 2024-05-06T00:00:00Z\r\n")
            for content in contents
        )
        == len(PAGES) + 2
    )


def test_audit_short_circuits_when_merkle_roots_match(archive):
    root_only_trees = {
        name: MerkleTree((None,) * 5 + tree.levels[-1:])
        for name, tree in archive.trees.items()
    }
    assert audit_replicas(root_only_trees).collect() == []
    dirty_manifest_df = archive.manifest.union(archive.manifest).union(
        archive.manifest.withColumn("offset", lit(None))
    )
    assert (
        MerkleTree.of_manifest(dirty_manifest_df.repartition(5)).root()
        == archive.trees["good"].root()
        is not None
    )


def test_audit_locates_all_corruption_types(archive, tmp_path):
    records = archive.manifest.orderBy("file", "offset").collect()
    altered_file, truncated_file, extended_file, missing_file, *_ = sorted(
        {record.file for record in records}
    )
    shutil.copytree(
        archive.folder,
        tmp_path,
        dirs_exist_ok=True,
        ignore=shutil.ignore_patterns(missing_file),
    )
    records_by_file = {
        name: [record for record in records if record.file == name]
        for name in (altered_file, truncated_file, missing_file)
    }
    content = bytearray((tmp_path / altered_file).read_bytes())
    for record in (records_by_file[altered_file][0], records_by_file[altered_file][-2]):
        content[record.offset + record.length - 1] ^= 1
    (tmp_path / altered_file).write_bytes(content)
    (tmp_path / truncated_file).write_bytes(
        (tmp_path / truncated_file).read_bytes()[
            : records_by_file[truncated_file][-2].offset + 9
        ]
    )
    (tmp_path / extended_file).write_bytes(
        (tmp_path / extended_file).read_bytes() + b"stray"
    )
    problems = [
        (records_by_file[altered_file][0], "altered"),
        (records_by_file[altered_file][-2], "altered"),
        (records_by_file[truncated_file][-2], "truncated"),
    ]
    problems += [
        (record, "missing")
        for record in (
            records_by_file[truncated_file][-1],
            *records_by_file[missing_file],
        )
    ]
    expected = [
        (record.file, record.offset, record.length, problem)
        for record, problem in problems
    ]
    expected.append(
        (
            extended_file,
            (archive.folder / extended_file).stat().st_size,
            5,
            "unexpected",
        )
    )

    corrupted_tree = MerkleTree.of_replica(archive.manifest, str(tmp_path))
    findings = collect_sorted_rows(
        audit_replicas(archive.trees | {"bad": corrupted_tree})
    )
    assert findings == [
        ("bad", *finding, ["manifest", "good"]) for finding in sorted(expected)
    ]
    no_majority_df = audit_replicas(
        {"good": archive.trees["good"], "bad": corrupted_tree}
    )
    assert [row.problem for row in no_majority_df.collect()] == ["disputed"] * 2 * len(
        expected
    )


def test_empty_archive_has_no_files_root_or_findings(spark, tmp_path):
    manifest_df = write_archive(
        table(spark, [], PAGE_SCHEMA), str(tmp_path), CAPTURE_TIME
    )
    tree = MerkleTree.of_replica(manifest_df, str(tmp_path))
    assert (
        list(tmp_path.iterdir()),
        tree.root(),
        audit_replicas({"a": tree, "b": tree}).collect(),
    ) == ([], None, [])

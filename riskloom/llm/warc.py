"""WARC 1.1 archives with one gzip member per record, written and read by the executors.

An archive is a folder accessible to all executors, given as a path or URI supported by ``pyarrow.fs``. Its manifest has
one row per record: ``file``, ``offset``, ``length``, the ``sha256`` of the compressed bytes, ``page_id`` and ``url``.
"""

from __future__ import annotations

import functools
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain, groupby, islice
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, make_valid_utf8
from pyspark.sql.pandas.types import from_arrow_schema

from riskloom.llm.batches import prepare_workers
from riskloom.llm.expressions import text_or_empty
from riskloom.llm.tables import stored

FILE_BYTES = 1 << 30
SEGMENT_BYTES = 16 << 20
NO_URL = "about:blank"

_GZIP = 16 + zlib.MAX_WBITS
_READ_BYTES = 1 << 20
_RECORDS_PER_BATCH = 256
_MANIFEST_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "sha256": pa.binary(),
        "page_id": pa.int64(),
        "url": pa.string(),
    }
)


def write_archive(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    file_bytes: int = FILE_BYTES,
    compression: int = 1,
) -> DataFrame:
    """Write every row of ``page_id``, ``url`` and ``html`` as a WARC resource record, and return the manifest.

    Each partition writes its own files, so there is no shuffle. Completed files are renamed to a content-addressed
    name, which makes task retries idempotent. Null html becomes an empty record, a null url becomes ``about:blank`` and
    a null id is omitted from the header. Pages are neither truncated nor deduplicated. Other columns are ignored, and
    empty input writes no files.
    """
    prepare_workers(pages.sparkSession)
    rows = pages.select(
        col("page_id").cast("bigint"),
        make_valid_utf8("url"),
        text_or_empty("html").cast("binary"),
    )
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    write_partition = functools.partial(
        _write_files, folder, date, file_bytes, compression
    )
    return stored(
        rows.mapInArrow(write_partition, from_arrow_schema(_MANIFEST_SCHEMA)),
        "manifest",
    )


def read_archive(manifest: DataFrame, folder: str) -> DataFrame:
    """Read ``page_id``, ``url`` and ``html`` for each manifest entry. Corrupt records raise; use an audit to find them."""
    schema = pa.schema({"page_id": pa.int64(), "url": pa.string(), "html": pa.string()})
    read_partition = functools.partial(_read_records, folder, schema)
    return partition_and_sort_ranges(manifest).mapInArrow(
        read_partition, from_arrow_schema(schema)
    )


def partition_and_sort_ranges(ranges: DataFrame) -> DataFrame:
    """Repartition byte ranges by file segment and sort them, so that even a single large file is read in parallel."""
    prepare_workers(ranges.sparkSession)
    ranges = ranges.select("file", "offset", "length")
    return ranges.repartition(
        "file", floor(col("offset") / SEGMENT_BYTES)
    ).sortWithinPartitions("file", "offset")


def read_ranges(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[str, int, Iterator[bytes]]]:
    """Yield each range's file, offset and byte chunks. A null length reads to EOF; missing data yields no bytes."""
    filesystem, root = fs.FileSystem.from_uri(folder)
    ranges = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for name, file_ranges in groupby(ranges, key=lambda row: row[0]):
        exists = filesystem.get_file_info(f"{root}/{name}").is_file
        with (
            filesystem.open_input_file(f"{root}/{name}")
            if exists
            else pa.BufferReader(b"")
        ) as raw:
            size, reader = raw.size(), io.BufferedReader(raw, _READ_BYTES)
            for _, offset, length in file_ranges:
                start, end = min(offset, size), (
                    size if length is None else min(offset + length, size)
                )
                reader.seek(start)
                yield name, offset, (
                    reader.read(min(_READ_BYTES, end - pos))
                    for pos in range(start, end, _READ_BYTES)
                )


def _serialize_record(
    page_id: int | None, url: str | None, html: bytes, date: str
) -> bytes:
    digest = hashlib.sha256(html).hexdigest()
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {url} {date} {digest}').urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(
            r"[\x00-\x20]", lambda match: quote(match[0]), url or NO_URL
        ),
        "WARC-Block-Digest": f"sha256:{digest}",
        "Page-ID": page_id,
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(html),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"WARC/1.1\r\n{header}\r\n".encode() + html + b"\r\n\r\n"


def _write_files(
    folder: str,
    date: str,
    file_bytes: int,
    compression: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    filesystem, root = fs.FileSystem.from_uri(folder)
    pages = (
        [value.as_py() for value in row]
        for batch in batches
        for row in zip(*batch.columns)
    )
    for file_index, first_page in enumerate(pages):
        filesystem.create_dir(root)
        temp_path = f"{root}/_draft-{uuid.uuid4().hex}"
        entries = []
        file_hash = hashlib.sha256()
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=_READ_BYTES
        ) as sink:
            for page_id, url, html in chain([first_page], pages):
                member = zlib.compress(
                    _serialize_record(page_id, url, html, date), compression, _GZIP
                )
                digest = hashlib.sha256(member).digest()
                entries.append((sink.tell(), len(member), digest, page_id, url))
                file_hash.update(digest)
                sink.write(member)
                if sink.tell() >= file_bytes:
                    break
        name = f"pages-{TaskContext.get().partitionId():05}-{file_index:03}-{file_hash.hexdigest()[:16]}.warc.gz"
        filesystem.move(temp_path, f"{root}/{name}")
        yield pa.record_batch(
            [[name] * len(entries), *zip(*entries)], schema=_MANIFEST_SCHEMA
        )


def _read_records(
    folder: str, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pages = (
        _parse_record(zlib.decompress(b"".join(chunks), _GZIP))
        for _, _, chunks in read_ranges(folder, batches)
    )
    while rows := list(islice(pages, _RECORDS_PER_BATCH)):
        yield pa.record_batch(list(zip(*rows)), schema=schema)


def _parse_record(record: bytes) -> tuple[int | None, str | None, str]:
    header, _, body = record.partition(b"\r\n\r\n")
    lines = (line.partition(":") for line in header.decode().split("\r\n")[1:])
    fields = {name.lower(): value.strip() for name, _, value in lines}
    page_id = int(fields["page-id"]) if "page-id" in fields else None
    return (
        page_id,
        fields.get("warc-target-uri"),
        body[: int(fields["content-length"])].decode(errors="replace"),
    )

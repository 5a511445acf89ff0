"""Write pages to WARC archives, deduplicating payloads with revisit records, and read archives as DataFrames.

Tasks read and write files directly through PyArrow file systems, so the folder must be on storage shared by all
executors. The file list is also a DataFrame and is never collected on a single machine.
"""

from __future__ import annotations

import io
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, make_valid_utf8, sha2, unhex, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clausemill.llm.buffers import blocks
from clausemill.llm.columns import whole_text
from clausemill.llm.warc_format import (
    Record,
    compress_record,
    labelled_digest,
    read_records,
)
from clausemill.operators.relational import broadcast_if_small, lookup
from clausemill.sources.file_tasks import open_folder
from clausemill.sources.filesystem import SparkPath
from clausemill.sources.workspace import materialize

RECORD_SCHEMA = (
    "path string, offset bigint, record_type string, record_id string, url string, date string, refers_to string, "
    "page_id bigint, refers_to_page bigint, content_type string, payload binary, payload_bytes bigint, "
    "payload_digest string, error string"
)

# The WARC 1.1 profile URI for revisit records with an identical payload.
_SAME_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_UNSAFE_IN_URI = re.compile(r"[\x00-\x20\x7f]")
_INTEGER = re.compile(r"-?[0-9]{1,19}")
_BUFFER_BYTES = 4 << 20
_RECORD_BYTES = 1024

Batches = Iterator[pa.RecordBatch]


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    date: datetime | None = None,
    level: int = 3,
) -> DataFrame:
    """Write one WARC record per (page_id, url, html) row and return the `path` and `n_records` of each new file.

    The payload is the UTF-8 HTML, or empty if null. Among identical payloads of at least `min_revisit_bytes`, the
    page with the lowest ID is written as a response and the rest as revisits. Duplicate rows produce duplicate
    records, null IDs sort last, and null URLs are written as `about:blank`. Page IDs are stored in extension headers.

    Each task attempt writes one uniquely named file, or none for an empty partition. Existing files are never
    overwritten. Read the returned files rather than the whole folder, which may hold partial files from failed tasks.
    """
    spark = pages.sparkSession
    payload = whole_text("html").cast("binary")
    hashed_pages = pages.select(
        col("page_id").cast("bigint"),
        make_valid_utf8(col("url").cast("string")).alias("url"),
        payload.alias("payload"),
        when(length(payload) >= min_revisit_bytes, unhex(sha2(payload, 256))).alias(
            "content"
        ),
    )
    payload_stats = hashed_pages.groupBy("content").agg(
        F.min("page_id").alias("first_page"), count("*").alias("n")
    )
    duplicate_payloads = materialize(
        payload_stats.where("n > 1").drop("n"), "repeated-payloads"
    )
    pages_to_write = lookup(
        hashed_pages, broadcast_if_small(duplicate_payloads), "content"
    ).drop("content")
    timestamp = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    SparkPath(spark, folder).make_folder()
    write_partition = partial(
        _write_file, SparkPath(spark, folder).uri(), timestamp, level
    )
    return materialize(
        pages_to_write.mapInArrow(write_partition, "path string, n_records bigint"),
        "warc-files",
    )


def read_warc(files: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """Read each file `path`, relative to `folder`, into one `RECORD_SCHEMA` row per WARC record.

    Each file is read sequentially by a single task. Block and payload digests are verified even when `payloads` is
    false, in which case payloads are returned as null. A revisit has an empty payload, with the size and digest of
    the original. A digest mismatch sets the record's `error`, and an unreadable byte range produces a row with only
    `path`, `offset` and `error`. Null paths and empty files produce no rows, and a missing file fails the job.
    """
    spark = files.sparkSession
    schema = StructType.fromDDL(RECORD_SCHEMA)
    paths = files.select("path").dropna()
    n_partitions = min(
        max(1, paths.count()), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    read_partition = partial(
        _read_files, SparkPath(spark, folder).uri(), payloads, to_arrow_schema(schema)
    )
    return paths.repartitionByRange(n_partitions, "path").mapInArrow(
        read_partition, schema
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill each revisit's payload from a valid response with the same digest, or with null if there is no match."""
    is_revisit = col("record_type").eqNullSafe("revisit")
    revisits = records.where(is_revisit).drop("payload")
    digests = broadcast_if_small(
        materialize(revisits.select("payload_digest").distinct(), "revisited")
    )
    responses = records.where("record_type = 'response' AND error IS NULL").join(
        digests, "payload_digest", "left_semi"
    )
    originals = responses.select("payload_digest", "payload").dropDuplicates(
        ["payload_digest"]
    )
    return records.where(~is_revisit).unionByName(
        lookup(revisits, originals, "payload_digest")
    )


def _write_file(folder_uri: str, date: str, level: int, batches: Batches) -> Batches:
    pages = (
        page
        for batch in batches
        for block in blocks(batch["payload"])
        for page in batch[block].to_pylist()
    )
    members = (
        compress_record(*_build_page_record(date, **page), level) for page in pages
    )
    if (first_member := next(members, None)) is None:
        return
    filesystem, root = open_folder(folder_uri)
    file_name = f"{uuid.uuid4().hex}.warc.gz"
    n_records = 1
    with filesystem.open_output_stream(
        root + file_name, compression=None, buffer_size=_BUFFER_BYTES
    ) as file:
        file.write(first_member)
        for member in members:
            file.write(member)
            n_records += 1
    yield pa.record_batch({"path": [file_name], "n_records": [n_records]})


def _build_page_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    first_page: int | None,
) -> tuple[dict[str, object], bytes]:
    digest = labelled_digest(payload)

    def build_record_id(page: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date} {page} {digest}').urn}>"

    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": build_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": _UNSAFE_IN_URI.sub(
            lambda match: quote(match[0]), url or "about:blank"
        ),
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page_id,
    }
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    if first_page in (None, page_id):
        return headers, http_header + payload
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": _SAME_PAYLOAD_PROFILE,
        "WARC-Refers-To": build_record_id(first_page),
        "Refers-To-Page-ID": first_page,
    }
    return headers | revisit_headers, http_header


def _read_files(
    folder_uri: str, payloads: bool, schema: pa.Schema, batches: Batches
) -> Batches:
    filesystem, root = open_folder(folder_uri)
    rows, buffered_bytes = [], 0
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        with io.BufferedReader(
            filesystem.open_input_file(root + path), _BUFFER_BYTES
        ) as file:
            for record in read_records(file):
                rows.append(
                    {
                        "path": path,
                        "payload": record.payload if payloads else None,
                        **_record_to_row(record),
                    }
                )
                buffered_bytes += _RECORD_BYTES + len(rows[-1]["payload"] or b"")
                if buffered_bytes >= _BUFFER_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _record_to_row(record: Record) -> dict[str, object]:
    header = record.headers.get
    http_header = record.http_headers.get
    size = None if record.payload is None else len(record.payload)
    return {
        "offset": record.offset,
        "record_type": header("warc-type"),
        "record_id": header("warc-record-id"),
        "url": header("warc-target-uri"),
        "date": header("warc-date"),
        "refers_to": header("warc-refers-to"),
        "page_id": _parse_bigint(header("page-id")),
        "refers_to_page": _parse_bigint(header("refers-to-page-id")),
        "content_type": http_header("content-type") or header("content-type"),
        "payload_bytes": (
            _parse_bigint(http_header("content-length"))
            if header("warc-type") == "revisit"
            else size
        ),
        "payload_digest": header("warc-payload-digest", "").rpartition(":")[2] or None,
        "error": record.error,
    }


def _parse_bigint(text: str | None) -> int | None:
    return (
        int(text)
        if text and _INTEGER.fullmatch(text) and -(1 << 63) <= int(text) < 1 << 63
        else None
    )

"""Tests for writing and reading WARC files. The corrupt records are synthetic."""

import base64
import gzip
import hashlib
import io
import random

import pytest

from clausemill.llm.warc import read_warc, resolve_revisits, write_warc
from clausemill.llm.warc_format import read_records
from clausemill.sources.tables import constant_table
from tests.llm.support import LONG_TEXT, PAGE_SCHEMA, with_conflicting_columns
from tests.support import collect_sorted_rows

RECORD_LIKE_PAYLOAD = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
PAGES = [
    (5, "http://a.example/5", "same"),
    (2, "http://a.example/2", "same"),
    (None, "http://a.example/none", "same"),
    (7, "http://a.example/7", ""),
    (6, None, None),
    (-8, "http://a.example/é b\r\nWARC-Type: fake", RECORD_LIKE_PAYLOAD),
    (9, "http://a.example/9", LONG_TEXT),
    (10, "http://a.example/10", "twice"),
    (10, "http://a.example/10", "twice"),
]


def make_gzip_member(block, *headers, length=None):
    lines = [
        "WARC/1.0",
        "WARC-Type: resource",
        *headers,
        f"content-length: {len(block) if length is None else length}",
    ]
    return gzip.compress(
        "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"
    )


def test_pages_round_trip_with_revisit_records_for_duplicate_payloads(spark, tmp_path):
    files = write_warc(
        with_conflicting_columns(constant_table(spark, PAGES, PAGE_SCHEMA)),
        str(tmp_path / "new"),
    )
    records_df = read_warc(files, str(tmp_path / "new"))
    revisits = {5: 2, None: 2, 7: 6}
    expected = {
        page_id: (
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            revisits.get(page_id),
            payload,
        )
        for page_id, _, html in PAGES
        for payload in [(html or "").encode()]
    }
    rows = collect_sorted_rows(
        resolve_revisits(records_df),
        "page_id",
        "payload_bytes",
        "payload_digest",
        "refers_to_page",
        "payload",
    )
    assert len(rows) == len(PAGES) and {row[0]: row[1:] for row in rows} == expected

    records_by_page = {record.page_id: record for record in records_df.collect()}
    assert {
        page_id
        for page_id, record in records_by_page.items()
        if record.record_type == "revisit"
    } == revisits.keys()
    assert all(
        records_by_page[page_id].refers_to == records_by_page[original_id].record_id
        for page_id, original_id in revisits.items()
    )
    assert (records_by_page[6].url, records_by_page[-8].url) == (
        "about:blank",
        "http://a.example/é%20b%0D%0AWARC-Type:%20fake",
    )
    assert records_by_page[5].payload == b"" and not any(
        record.error for record in records_by_page.values()
    )
    file_bytes = (tmp_path / "new" / records_by_page[2].path).read_bytes()
    assert gzip.decompress(file_bytes[records_by_page[2].offset :]).startswith(
        b"WARC/1.1\r\nWARC-Type: response\r\n"
    )


def test_multi_megabyte_header_round_trips(spark, tmp_path):
    url = "http://a.example/" + "x" * 2_000_000
    files = write_warc(
        constant_table(spark, [(1, url, "page"), (2, url, "page")], PAGE_SCHEMA),
        str(tmp_path),
    )
    assert collect_sorted_rows(
        read_warc(files, str(tmp_path)), "page_id", "url", "error"
    ) == [(1, url, None), (2, url, None)]


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    files = write_warc(
        constant_table(spark, PAGES[:5], PAGE_SCHEMA),
        str(tmp_path),
        min_revisit_bytes=4,
    )
    assert collect_sorted_rows(
        read_warc(files, str(tmp_path)).filter("record_type = 'revisit'"), "page_id"
    ) == [(None,), (5,)]


def test_empty_input_writes_no_files(spark, tmp_path):
    files = write_warc(constant_table(spark, [], PAGE_SCHEMA), str(tmp_path))
    assert read_warc(files, str(tmp_path)).collect() == [] == list(tmp_path.iterdir())


def test_reads_third_party_records_of_varying_sizes_in_order():
    blocks = [
        random.Random(size).randbytes(size)
        for size in (0, 1, *range(16_100, 16_400, 7), 3_000_000)
    ]
    members = [
        make_gzip_member(
            b,
            f"WARC-Block-Digest: SHA-256:{hashlib.sha256(b).hexdigest()}",
            "X: a",
            "\tb",
        )
        for b in blocks
    ]
    records = list(read_records(io.BytesIO(b"".join(members))))
    assert [(r.payload, r.error, r.headers["x"]) for r in records] == [
        (block, None, "a b") for block in blocks
    ]
    assert [record.offset for record in records] == [
        sum(map(len, members[:n])) for n in range(len(members))
    ]


@pytest.mark.parametrize(
    ("damaged", "error"),
    [
        (
            make_gzip_member(b"text", "WARC-Block-Digest: sha1:AAAA"),
            "block does not match",
        ),
        (
            make_gzip_member(b"text", "WARC-Payload-Digest: md5:00"),
            "payload does not match",
        ),
        (make_gzip_member(b"text", length=3), "Content-Length"),
        (make_gzip_member(b"text", length=10**15), "Content-Length"),
        (make_gzip_member(b"text", length="many"), "Content-Length"),
        (make_gzip_member(b"text")[:-6] + bytes(6), "incorrect data check"),
        (gzip.compress(b"plain"), "no WARC record"),
        (gzip.compress(b"WARC/1.1\r\n" + b"x" * 2_000_000), "header does not end"),
        (b"stray \x1f\x8b\x08 bytes" * 3000, "incorrect header check"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_reports_corrupt_record_and_continues_reading(damaged, error):
    first, middle, last = read_records(
        io.BytesIO(make_gzip_member(b"one") + damaged + make_gzip_member(b"two"))
    )
    assert (first.payload, first.error, last.payload, last.error) == (
        b"one",
        None,
        b"two",
        None,
    )
    assert error in middle.error


def test_truncated_file_reports_error_on_last_record():
    errors = [
        record.error
        for record in read_records(io.BytesIO((make_gzip_member(b"one") * 2)[:-9]))
    ]
    assert errors == [None, "the file ends inside a record"]

"""Serialize and parse WARC records (ISO 28500), with one gzip member per record."""

from __future__ import annotations

import base64
import hashlib
import io
import zlib
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from typing import BinaryIO

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_FEED_BYTES = 16 << 10
_READ_BYTES = 1 << 20
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


@dataclass
class Record:
    """A WARC record starting at byte `offset` of its file. Header names are lowercased."""

    offset: int
    headers: dict[str, str] = field(default_factory=dict)
    http_headers: dict[str, str] = field(default_factory=dict)
    payload: bytes | None = None
    error: str | None = None


def labelled_digest(data: bytes) -> str:
    """Return a digest header value in the conventional `sha1:<base32>` format."""
    return f"sha1:{base64.b32encode(hashlib.sha1(data).digest()).decode()}"


def compress_record(headers: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Serialize a record as a gzip member, adding the block's length and digest and omitting headers set to None."""
    fields = {
        **headers,
        "WARC-Block-Digest": labelled_digest(block),
        "Content-Length": len(block),
    }
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return zlib.compress(
        b"".join([f"WARC/1.1\r\n{lines}\r\n".encode(), block, _BLANK_LINE]),
        level,
        _GZIP_WBITS,
    )


def read_records(file: BinaryIO) -> Iterator[Record]:
    """Stream the records of a file in order, keeping one in memory at a time.

    An unreadable byte range yields a single error record, and reading resumes at the next valid gzip member.
    """
    is_recovering = False
    while file.read(1):
        offset = file.seek(-1, io.SEEK_CUR)
        try:
            record = _parse(offset, io.BufferedReader(_GzipMemberReader(file)))
        except (ValueError, zlib.error) as error:
            if not is_recovering:
                yield Record(offset, error=str(error))
            is_recovering = True
            _seek_member(file, offset + 1)
        else:
            is_recovering = False
            yield record


class _GzipMemberReader(io.RawIOBase):
    """Streaming reader for the gzip member at the current file position. Leaves the file at the end of the member."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._inflater = zlib.decompressobj(_GZIP_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        data = b""
        while not data and not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._file.read(_FEED_BYTES)
            data = self._inflater.decompress(compressed, len(buffer))
            if self._inflater.eof:
                self._file.seek(-len(self._inflater.unused_data), io.SEEK_CUR)
            elif not compressed and not data:
                raise ValueError("the file ends inside a record")
        buffer[: len(data)] = data
        return len(data)


def _parse(offset: int, member: BinaryIO) -> Record:
    if not member.readline(16).startswith(b"WARC/"):
        raise ValueError("the member is no WARC record")
    header_lines = []
    while (line := member.readline()) not in (b"\r\n", b"\n"):
        if not line.endswith(b"\n"):
            raise ValueError("the header does not end")
        header_lines.append(line)
    headers = _fields(header_lines)
    if not headers.get("content-length", "").isdecimal():
        raise ValueError("the header has no Content-Length")
    chunks = []
    remaining_bytes = int(headers["content-length"])
    while chunk := member.read(min(remaining_bytes, _READ_BYTES)):
        chunks.append(chunk)
        remaining_bytes -= len(chunk)
    if member.read(len(_BLANK_LINE) + 1) != _BLANK_LINE:
        raise ValueError("the record does not end where its Content-Length says")

    block = b"".join(chunks)
    record = Record(offset, headers, payload=block)
    if headers.get("content-type", "").startswith("application/http"):
        http_header, _, record.payload = block.partition(_BLANK_LINE)
        record.http_headers = _fields(http_header.splitlines()[1:])
    if not _matches_digest(headers.get("warc-block-digest", ""), block):
        record.error = "the block does not match its digest"
    elif headers.get("warc-type") != "revisit" and not _matches_digest(
        headers.get("warc-payload-digest", ""), record.payload
    ):
        record.error = "the payload does not match its digest"
    return record


def _fields(lines: Iterable[bytes]) -> dict[str, str]:
    fields, name = {}, None
    for line in lines:
        text = line.decode(errors="replace")
        if name and text.startswith((" ", "\t")):
            fields[name] += f" {text.strip()}"
        else:
            name, _, value = text.partition(":")
            fields[name := name.strip().lower()] = value.strip(" \t\r\n")
    return fields


def _matches_digest(expected: str, data: bytes) -> bool:
    """Check `data` against a base32 or hex digest. Missing digests and unsupported algorithms pass the check."""
    algorithm, _, value = expected.lower().replace("-", "").partition(":")
    if algorithm not in _DIGEST_ALGORITHMS:
        return True
    actual = hashlib.new(algorithm, data).digest()
    return value == actual.hex() or value.rstrip("=") == base64.b32encode(
        actual
    ).decode().lower().rstrip("=")


def _seek_member(file: BinaryIO, position: int) -> None:
    """Seek to the next candidate gzip member at or after `position`, or to EOF if there is none."""
    file.seek(position)
    while len(chunk := file.read(_FEED_BYTES)) >= len(_GZIP_MAGIC):
        if (magic_offset := chunk.find(_GZIP_MAGIC)) >= 0:
            file.seek(magic_offset - len(chunk), io.SEEK_CUR)
            return
        file.seek(1 - len(_GZIP_MAGIC), io.SEEK_CUR)

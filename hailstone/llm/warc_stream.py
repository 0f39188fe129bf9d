"""Convert between WARC byte streams (ISO 28500) and chunk rows, holding at most one chunk in memory."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator, Mapping
from itertools import count
from typing import BinaryIO, NamedTuple

MAX_HEAD_BYTES = 2**20
_RECORD_END = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_CONTROL_CHARS = re.compile("[\x00-\x1f\x7f]")


class Chunk(NamedTuple):
    """A slice of a record's payload, with the cumulative size and hex SHA-1 up to the end of the slice.

    Every chunk has the record's `headers`, keyed by lowercase name. The first also has the `http_head` that precedes
    the payload, if any. On the last, `intact` says whether the declared SHA-1 matches, or is None if none was declared.
    """

    record_id: str | None
    chunk_number: int
    is_last: bool
    headers: Mapping[str, str]
    http_head: bytes
    data: bytes
    bytes_so_far: int
    digest_so_far: str
    intact: bool | None


def chunk_payload(
    headers: Mapping[str, str],
    http_head: bytes,
    payload: BinaryIO,
    size: int,
    chunk_bytes: int,
) -> Iterator[Chunk]:
    """Yield the next `size` bytes of a stream as the chunks of one record. An empty payload yields one empty chunk."""
    record_id = headers.get("warc-record-id")
    digest = hashlib.sha1()
    offset = 0
    for chunk_number in count():
        data = payload.read(read_size := min(chunk_bytes, size - offset))
        if len(data) < read_size:
            raise ValueError(f"Record {record_id} is cut short.")
        digest.update(data)
        offset += read_size
        intact = (
            _matches_declared_digest(headers, digest.digest())
            if offset == size
            else None
        )
        head = b"" if chunk_number else http_head
        yield Chunk(
            record_id,
            chunk_number,
            offset == size,
            headers,
            head,
            data,
            offset,
            digest.hexdigest(),
            intact,
        )
        if offset == size:
            return


def parse_records(stream: BinaryIO, chunk_bytes: int) -> Iterator[Chunk]:
    """Parse an uncompressed WARC stream into chunks. Payloads are returned as stored, without HTTP decoding."""
    while version := stream.readline(MAX_HEAD_BYTES):
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError(f"Expected a WARC record, found {version[:40]!r}.")
        headers = _fields(_read_head(stream, MAX_HEAD_BYTES))
        if not headers.get("content-length", "").isdigit():
            raise ValueError(
                f"Record {headers.get('warc-record-id')} has no valid Content-Length."
            )
        size = int(headers["content-length"])
        is_http = headers.get("content-type", "").lower().startswith("application/http")
        http_head = _read_head(stream, min(size, MAX_HEAD_BYTES)) if is_http else b""
        yield from chunk_payload(
            headers, http_head, stream, size - len(http_head), chunk_bytes
        )


def serialise_records(
    chunks: Iterable[Chunk], level: int
) -> Iterator[tuple[bytes, bool]]:
    """Yield (compressed bytes, end-of-record flag) pairs, using one gzip member per record.

    A record's chunks must be contiguous and ordered, and their sizes must sum to its Content-Length.
    """
    previous = None
    for chunk in chunks:
        expected = (
            (previous.record_id, previous.chunk_number + 1)
            if previous
            else (chunk.record_id, 0)
        )
        if (chunk.record_id, chunk.chunk_number) != expected:
            raise ValueError(
                f"Chunk {expected[1]} of record {expected[0]} is missing or out of order."
            )
        parts = [chunk.data]
        if not previous:
            compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
            bytes_left = int(chunk.headers["content-length"])
            parts = [_serialise_headers(chunk.headers), chunk.http_head, *parts]
        bytes_left -= len(chunk.http_head) + len(chunk.data)
        output = b"".join(map(compressor.compress, parts))
        if chunk.is_last and bytes_left:
            raise ValueError(
                f"The chunks of record {chunk.record_id} don't add up to its Content-Length."
            )
        yield output + (
            compressor.compress(_RECORD_END) + compressor.flush()
            if chunk.is_last
            else b""
        ), chunk.is_last
        previous = None if chunk.is_last else chunk
    if previous:
        raise ValueError(f"The last chunk of record {previous.record_id} is missing.")


def format_digest(sha1: bytes) -> str:
    """Format a SHA-1 digest as a base32 WARC header value."""
    return f"sha1:{base64.b32encode(sha1).decode()}"


def _matches_declared_digest(headers: Mapping[str, str], sha1: bytes) -> bool | None:
    declared = headers.get("warc-payload-digest", "").lower()
    if headers.get("warc-type") == "revisit" or not declared.startswith("sha1:"):
        return None
    return declared in (format_digest(sha1).lower(), f"sha1:{sha1.hex()}")


def _read_head(stream: BinaryIO, max_bytes: int) -> bytes:
    """Read a header block up to and including the first empty line, consuming at most `max_bytes`."""
    head = bytearray()
    while (line := stream.readline(max_bytes - len(head))).strip(b"\r\n"):
        head += line
    return bytes(head + line)


def _fields(head: bytes) -> dict[str, str]:
    """Parse header fields, unfolding continuation lines and joining the values of repeated fields with commas."""
    fields: dict[str, str] = {}
    for line in (
        re.sub(rb"\r?\n[ \t]+", b" ", head).decode(errors="replace").split("\n")
    ):
        name, colon, value = line.partition(":")
        if colon:
            name = name.strip().lower()
            value = value.strip(" \t\r")
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields


def _serialise_headers(headers: Mapping[str, str]) -> bytes:
    """Serialise WARC headers, percent-encoding control characters in values to prevent header injection."""
    lines = ["WARC/1.1"]
    for name, value in headers.items():
        words = (
            word.upper() if word in ("warc", "id", "uri", "ip") else word.title()
            for word in name.split("-")
        )
        lines.append(
            f"{'-'.join(words)}: {_CONTROL_CHARS.sub(lambda match: f'%{ord(match[0]):02X}', value)}"
        )
    return "\r\n".join(lines).encode() + _RECORD_END

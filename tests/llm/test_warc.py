"""Tests for WARC reading and writing. All pages, URLs and corrupt archives in this file are synthetic test data."""

import gzip
import hashlib
import io
import tracemalloc
import zlib

import pytest

from hailstone.llm.warc import (
    describe_records,
    list_archives,
    pages_to_chunks,
    read_archives,
    write_archives,
)
from hailstone.llm.warc_stream import chunk_payload, parse_records, serialise_records
from hailstone.sources.literal import create_literal_df
from tests.compare import assert_same_rows, records, to_sorted_tuples
from tests.llm.samples import random_text, with_clashing_columns

EXTERNAL_WARC = (
    b"WARC/1.0\r\nWARC-Type: warcinfo\r\nWARC-Record-ID: <urn:x:1>\r\nNote: folded\r\n  line\r\n"
    b"Content-Length: 0\r\n\r\n\r\n\r\n"
    b"WARC/1.0\r\nwarc-type: response\r\nWARC-Record-ID: <urn:x:2>\r\n"
    b"Content-Type: application/http;msgtype=response\r\n"
    b"WARC-Payload-Digest: sha1:VGMT4NSHA2AWVOR6EVYXQUGCNSONBWE5\r\nContent-Length: 22\r\n\r\n"
    b"HTTP/1.1 200 OK\r\n\r\nabc\r\n\r\n"
)


def pages(spark, rows):
    return with_clashing_columns(
        create_literal_df(spark, rows, "page_id long, url string, html string")
    )


def test_edge_case_pages_round_trip_through_archives(spark, tmp_path, no_broadcasts):
    large_html = "é" * 500
    small_html = "x" * 999
    long_html = random_text(1, 30_000)
    cases = [
        ((3, "http://a.example/", large_html), 7),
        ((7, None, large_html), None),
        ((7, None, large_html), None),
        ((None, "http://a.example/\r\nWARC-Type: forged", large_html), 7),
        ((8, "http://a.example/", small_html), None),
        ((9, "http://a.example/", small_html), None),
        ((10, "", None), None),
        ((11, "http://é.example/", ""), None),
        ((12, "http://a.example/", "\r\n\r\nWARC/1.1\r\n\r\n\x00"), None),
        ((12, "http://a.example/", long_html), None),
    ]
    chunks_df = pages_to_chunks(
        pages(spark, [row for row, _ in cases]), chunk_bytes=300
    ).coalesce(1)
    archive_dir = tmp_path / "crawl 1"
    manifest_df = write_archives(chunks_df, str(archive_dir), archive_bytes=1000)
    assert 1 < manifest_df.count() < len(cases)
    gzip_member_count = 0
    for archive in archive_dir.glob("*.warc.gz"):
        remaining = archive.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(31)
            assert decompressor.decompress(remaining).startswith(
                b"WARC/1.1\r\nWARC-Type: re"
            )
            gzip_member_count = gzip_member_count + 1
            remaining = decompressor.unused_data
    assert gzip_member_count == len(cases)

    (archive_dir / "part-00000-of-a-lost-attempt.warc.gz").write_bytes(
        gzip.compress(EXTERNAL_WARC)
    )
    actual_df = describe_records(
        read_archives(list_archives(spark, str(archive_dir)), 700)
    )
    expected = []
    for (page_id, _, html), original_page_id in cases:
        payload = (html or "").encode()
        record_fields = (
            ("revisit", original_page_id, None)
            if original_page_id
            else ("response", None, True)
        )
        expected.append(
            (page_id, len(payload), hashlib.sha1(payload).hexdigest(), *record_fields)
        )
    columns = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "intact",
    ]
    assert_same_rows(to_sorted_tuples(actual_df.select(columns)), expected)
    with pytest.raises(FileExistsError):
        write_archives(chunks_df, str(archive_dir))


def test_external_archives_are_read_in_chunks_and_can_be_rewritten(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "plain one.warc").write_bytes(EXTERNAL_WARC)
    (tmp_path / "in" / "damaged.warc.gz").write_bytes(
        gzip.compress(EXTERNAL_WARC.replace(b"abc", b"abd"))
    )
    manifest_df = write_archives(
        read_archives(list_archives(spark, str(tmp_path / "in")), 1),
        str(tmp_path / "out"),
    )
    chunks = records(read_archives(manifest_df, 2))
    assert {dict(row["headers"]).get("note") for row in chunks} == {"folded line", None}
    columns = ("chunk_number", "data", "bytes_so_far", "digest_so_far", "intact")
    assert_same_rows(
        [
            [row[column] for column in columns]
            for row in chunks
            if row["record_id"] == "<urn:x:2>"
        ],
        2 * [(0, b"ab", 2, hashlib.sha1(b"ab").hexdigest(), None)]
        + [
            (1, b"c", 3, hashlib.sha1(b"abc").hexdigest(), True),
            (1, b"d", 3, hashlib.sha1(b"abd").hexdigest(), False),
        ],
    )


def test_oversized_record_is_streamed_with_bounded_memory(tmp_path):
    size = 48 * 2**20
    with open(tmp_path / "payload", "w+b") as payload, open(
        tmp_path / "archive", "w+b"
    ) as archive:
        payload.truncate(size)
        tracemalloc.start()
        chunks = chunk_payload(
            {"warc-record-id": "<urn:x:1>", "content-length": str(size)},
            b"",
            payload,
            size,
            2**16,
        )
        archive.writelines(compressed for compressed, _ in serialise_records(chunks, 1))
        archive.seek(0)
        [last_chunk] = (
            chunk for chunk in parse_records(gzip.open(archive), 2**16) if chunk.is_last
        )
        peak_bytes = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
    assert (last_chunk.bytes_so_far, last_chunk.digest_so_far) == (
        size,
        hashlib.sha1(bytes(size)).hexdigest(),
    )
    assert peak_bytes < 2 * 2**20


@pytest.mark.parametrize(
    "damaged",
    [
        EXTERNAL_WARC[:-6],
        b"junk\r\n" + EXTERNAL_WARC,
        EXTERNAL_WARC.replace(b"Length: 22", b"Length: x"),
    ],
)
def test_rejects_malformed_archives(damaged):
    with pytest.raises(ValueError):
        list(parse_records(io.BytesIO(damaged), 10))


@pytest.mark.parametrize("order", [(1, 3), (1, 2), (2, 1, 3)])
def test_rejects_missing_or_out_of_order_chunks(order):
    chunks = list(parse_records(io.BytesIO(EXTERNAL_WARC), 1))
    with pytest.raises(ValueError, match="missing"):
        list(serialise_records([chunks[n] for n in order], 1))


def test_no_pages(spark, tmp_path):
    manifest_df = write_archives(
        pages_to_chunks(pages(spark, [])), str(tmp_path / "crawl")
    )
    assert describe_records(read_archives(manifest_df)).collect() == []

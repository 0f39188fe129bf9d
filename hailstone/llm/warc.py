"""Write and read WARC archives through a chunked record table.

The table has one row per ``record_id`` and ``chunk_number`` (see ``warc_stream.Chunk``), so records of any size can be
read, filtered and rewritten without being fully loaded into memory. Each row carries the payload's cumulative size
and digest, so the ``is_last`` row describes the whole record without an aggregation.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, count

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    length,
    make_valid_utf8,
    sha2,
    struct,
    to_json,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from hailstone import scratch
from hailstone.llm.corpus import prepare_for_python_udf, encode_utf8
from hailstone.llm.storage import resolve_filesystem
from hailstone.llm.warc_stream import (
    Chunk,
    chunk_payload,
    format_digest,
    parse_records,
    serialise_records,
)
from hailstone.operators.lookup import LookupTable
from hailstone.sources import files

CHUNK_BYTES = 2**20
MANIFEST = "manifest.parquet"

_CHUNK_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "chunk_number": pa.int64(),
        "is_last": pa.bool_(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_head": pa.binary(),
        "data": pa.binary(),
        "bytes_so_far": pa.int64(),
        "digest_so_far": pa.string(),
        "intact": pa.bool_(),
    }
)
_BATCH_BYTES = 4 * 2**20
_BATCH_ROWS = 1024
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def pages_to_chunks(
    pages: DataFrame,
    *,
    min_revisit_bytes: int = 1000,
    chunk_bytes: int = CHUNK_BYTES,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Build a chunk table with one WARC record per input row (``page_id``, ``url``, ``html``).

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest id becomes a response, and
    the others become revisit records with no stored payload. Only digests are shuffled to find the duplicates.

    Null html becomes an empty payload, a null url becomes "about:blank", and null ids sort lowest. Ties are broken by
    record id, which is derived from id, url and payload, so exact duplicate rows produce identical records. Other
    columns are ignored, and empty input returns an empty result. `captured_at` defaults to the current time.
    """
    _check_chunk_size(chunk_bytes)
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def to_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Chunk]:
        for page in _iter_rows(batches):
            payload = page["payload"]
            is_revisit = page["original_id"] not in (None, page["record_id"])
            http_head = _HTTP_HEAD % len(payload)
            stored_bytes = 0 if is_revisit else len(payload)
            headers = {
                "warc-type": "revisit" if is_revisit else "response",
                "warc-record-id": _format_urn(page["record_id"]),
                "warc-date": warc_date,
                "warc-target-uri": page["url"] or "about:blank",
                "warc-payload-digest": format_digest(hashlib.sha1(payload).digest()),
                "warc-profile": _REVISIT_PROFILE if is_revisit else None,
                "warc-refers-to": (
                    _format_urn(page["original_id"]) if is_revisit else None
                ),
                "page-id": page["page_id"],
                "content-type": "application/http; msgtype=response",
                "content-length": len(http_head) + stored_bytes,
            }
            non_null_headers = {
                name: str(value) for name, value in headers.items() if value is not None
            }
            yield from chunk_payload(
                non_null_headers,
                http_head,
                io.BytesIO(payload),
                stored_bytes,
                chunk_bytes,
            )

    encoded = pages.select(
        "page_id",
        make_valid_utf8("url").alias("url"),
        encode_utf8("html").alias("payload"),
    )
    hashed = prepare_for_python_udf(encoded).withColumn(
        "content", _sha256(col("payload"))
    )
    hashed = hashed.withColumn(
        "record_id", _sha256(to_json(struct("page_id", "url", "content"))).substr(1, 16)
    )
    groups = hashed.where(length("payload") >= min_revisit_bytes).groupBy("content")
    latest = groups.agg(
        F.max(struct("page_id", "record_id")).record_id.alias("original_id"),
        F.count("*").alias("n"),
    )
    joined = LookupTable(latest.where("n > 1").drop("n"), "content").join(hashed)
    return joined.mapInArrow(
        lambda batches: _chunks_to_batches(to_chunks(batches)),
        from_arrow_schema(_CHUNK_SCHEMA),
    )


def write_archives(
    chunks: DataFrame, directory: str, *, archive_bytes: int = 10**9, level: int = 4
) -> DataFrame:
    """Stream a chunk table into gzipped archives in a new directory and return the manifest of ``archive`` paths.

    A record's chunks must be contiguous and ordered within a partition, as they are after `pages_to_chunks`,
    `read_archives` and header filters; otherwise repartition by record and sort first. Archives roll over at the first
    record boundary at or after `archive_bytes`. Each task attempt writes its own files, and the manifest committed by
    Spark lists only those from successful attempts, so executor loss neither duplicates nor drops records.
    """
    spark = chunks.sparkSession
    if files.exists(spark, directory):
        raise FileExistsError(f"{directory} exists already; it is left as it is.")
    directory = files.qualify_path(spark, directory)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, path = resolve_filesystem(directory)
        prefix = f"part-{TaskContext.get().partitionId():05}-{uuid.uuid4().hex}"
        file_counter = count()
        parts = serialise_records(
            (
                Chunk(**row | {"headers": dict(row["headers"])})
                for row in _iter_rows(batches)
            ),
            level,
        )
        for first_part in parts:
            name = f"{prefix}-{next(file_counter)}.warc.gz"
            record_count = 0
            size = 0
            file_system.create_dir(path)
            with file_system.open_output_stream(
                f"{path}/{name}.open", buffer_size=_BATCH_BYTES
            ) as archive:
                for compressed, ends_record in chain([first_part], parts):
                    record_count, size = (
                        record_count + ends_record,
                        size + archive.write(compressed),
                    )
                    if ends_record and size >= archive_bytes:
                        break
            file_system.move(f"{path}/{name}.open", f"{path}/{name}")
            yield pa.record_batch(
                {
                    "archive": [f"{directory}/{name}"],
                    "records": [record_count],
                    "bytes": [size],
                }
            )

    manifest = chunks.select(*Chunk._fields).mapInArrow(
        write_partition, "archive string, records long, bytes long"
    )
    manifest.write.parquet(f"{directory}/{MANIFEST}")
    return list_archives(spark, directory)


def list_archives(spark: SparkSession, path: str) -> DataFrame:
    """List ``archive`` paths from a directory's manifest, falling back to all its .warc and .warc.gz files."""
    if files.exists(spark, f"{path}/{MANIFEST}"):
        return spark.read.parquet(f"{path}/{MANIFEST}")
    listing = spark.read.format("binaryFile").load(
        path, pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    return listing.select(col("path").alias("archive"), col("length").alias("bytes"))


def read_archives(archives: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Stream the listed archives, gzipped or uncompressed, into a chunk table. A malformed archive raises an error."""
    _check_chunk_size(chunk_bytes)

    def read_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Chunk]:
        for row in _iter_rows(batches):
            file_system, path = resolve_filesystem(row["archive"])
            with io.BufferedReader(
                file_system.open_input_stream(path, compression=None), CHUNK_BYTES
            ) as reader:
                stream = (
                    gzip.GzipFile(fileobj=reader, mode="rb")
                    if reader.peek(2)[:2] == b"\x1f\x8b"
                    else reader
                )
                try:
                    yield from parse_records(stream, chunk_bytes)
                except (ValueError, EOFError, gzip.BadGzipFile) as error:
                    raise ValueError(
                        f"{row['archive']} is malformed: {error}"
                    ) from error

    paths = archives.select("archive").repartition(max(1, archives.count()))
    return paths.mapInArrow(
        lambda batches: _chunks_to_batches(read_chunks(batches)),
        from_arrow_schema(_CHUNK_SCHEMA),
    )


def describe_records(chunks: DataFrame) -> DataFrame:
    """Return one row per record with ``record_id``, ``page_id``, ``url``, ``record_type``, ``intact``, and the full
    payload's ``payload_bytes`` and ``payload_digest``.

    Revisit records inherit the size and digest of the referenced response, and its page id as ``refers_to``. These
    are null if that response is missing from the table.
    """
    records = scratch.save(
        chunks.where("is_last").selectExpr(
            "record_id",
            "try_cast(headers['page-id'] AS long) AS page_id",
            "headers['warc-target-uri'] AS url",
            "headers['warc-type'] AS record_type",
            "intact",
            "bytes_so_far AS payload_bytes",
            "digest_so_far AS payload_digest",
            "headers['warc-refers-to'] AS original_id",
        )
    )
    revisits = records.where("record_type = 'revisit'")
    non_revisits = records.where("NOT record_type <=> 'revisit'")
    originals = non_revisits.join(
        revisits.selectExpr("original_id AS record_id").distinct(),
        "record_id",
        "left_semi",
    )
    payloads = originals.selectExpr(
        "record_id", "payload_bytes", "payload_digest", "page_id AS refers_to"
    )
    lookup = LookupTable(payloads.dropDuplicates(["record_id"]), "record_id")
    resolved = lookup.join(
        revisits.drop("payload_bytes", "payload_digest"), "original_id"
    )
    return non_revisits.unionByName(resolved, allowMissingColumns=True).drop(
        "original_id"
    )


def _chunks_to_batches(chunks: Iterable[Chunk]) -> Iterator[pa.RecordBatch]:
    rows, size = [], 0
    for chunk in chunks:
        rows.append(tuple(chunk))
        size += len(chunk.data) + len(chunk.http_head)
        if size >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
            yield pa.RecordBatch.from_struct_array(
                pa.array(rows, pa.struct(_CHUNK_SCHEMA))
            )
            rows, size = [], 0
    yield pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(_CHUNK_SCHEMA)))


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), 16):
            yield from batch.slice(start, 16).to_pylist()


def _sha256(value: Column) -> Column:
    return unhex(sha2(value, 256))


def _format_urn(record_id: bytes) -> str:
    return f"<{uuid.UUID(bytes=record_id, version=4).urn}>"


def _check_chunk_size(chunk_bytes: int) -> None:
    if chunk_bytes < 1:
        raise ValueError("A chunk must hold at least one byte.")

"""Write and read WARC archives, with revisit records, segmented records and chunked HTTP bodies.

A record's segments may be spread across files in any order. The reader groups them by origin id, sorts them by
segment number, and validates completeness and total length before decoding the response. Decoding is streamed, so a
record may be larger than a task's memory. Unsegmented records are decoded in the task that reads them, without a
shuffle.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from io import BufferedIOBase, BytesIO
from itertools import chain, groupby

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fluxloom.llm.frames import salted_join
from fluxloom.llm.texts import flat_map, map_rows, utf8_bytes
from fluxloom.llm.warc_format import (
    FramingError,
    decode_records,
    format_sha1_digest,
    encode_record,
    iter_http_body,
    build_http_response,
    concat_blocks,
    read_remaining,
)
from fluxloom.operators.rows import repeat_rows
from fluxloom.session import checkpoint

RECORD_SCHEMA = (
    "record_id string, record_type string, page_id long, url string, date string, refers_to string, "
    "n_segments int, payload_offset long, payload binary, payload_digest string, status string"
)
PIECE_BYTES = 32 * 2**20

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP_LEVEL = 3


@dataclass(frozen=True)
class WarcLayout:
    """Archive layout options. Each file holds at most `segment_bytes * records_per_file` bytes of record blocks."""

    min_revisit_bytes: int = 0
    """Payloads below this size are always stored in full instead of being deduplicated as revisit records."""
    chunk_bytes: int = 4096
    segment_bytes: int = 16384
    records_per_file: int = 4096


def _plan_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each page's `role` (original, revisit or small), `digest`, `page_id`, `url` and `payload` to store."""
    payload = utf8_bytes(F.col("html"))
    pages = pages.select(
        F.unhex(F.sha1(payload)).alias("digest"),
        "page_id",
        "url",
        payload.alias("payload"),
    )
    is_small = (
        F.length("payload") < min_revisit_bytes if min_revisit_bytes else F.lit(False)
    )
    dedup_candidates = pages.filter(~is_small)
    page = F.struct("page_id", "url")
    # Partial aggregation deduplicates within each task, so each distinct payload is shuffled once per task.
    originals = dedup_candidates.groupBy("digest").agg(
        F.max(page).alias("page"), F.first("payload").alias("payload")
    )
    revisits = (
        dedup_candidates.select("digest", page.alias("page"), F.lit(1).alias("copies"))
        .union(originals.select("digest", "page", F.lit(-1)))
        .groupBy("digest", "page")
        .agg(F.sum("copies").alias("copies"))
    )
    return (
        originals.selectExpr("'original' AS role", "digest", "page.*", "payload")
        .union(
            repeat_rows(revisits, "copies").selectExpr(
                "'revisit'", "digest", "page.*", "NULL"
            )
        )
        .union(pages.filter(is_small).selectExpr("'small'", "*"))
    )


def _record_id(identifier: uuid.UUID) -> str:
    return f"<{identifier.urn}>"


def _segment_record(fields: dict, block: bytes, segment_bytes: int) -> Iterator[bytes]:
    """Encode a record, splitting a block over `segment_bytes` into a first segment and continuation records."""
    if len(block) <= segment_bytes:
        yield encode_record(fields, block)
        return
    yield encode_record(fields | {"WARC-Segment-Number": 1}, block[:segment_bytes])
    for segment_number, start in enumerate(
        range(segment_bytes, len(block), segment_bytes), 2
    ):
        continuation_fields = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": _record_id(uuid.uuid4()),
            "WARC-Date": fields["WARC-Date"],
            "WARC-Target-URI": fields["WARC-Target-URI"],
            "WARC-Segment-Origin-ID": fields["WARC-Record-ID"],
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(block) if start + segment_bytes >= len(block) else None
            ),
        }
        yield encode_record(continuation_fields, block[start : start + segment_bytes])


def _encode_page(
    layout: WarcLayout, archive_id: uuid.UUID, date: str, *planned: object
) -> Iterator[tuple[bytes]]:
    """Encode one row of `_plan_records` as gzip members, omitting the last byte of each."""
    role, digest, page_id, url, payload = planned
    # Derive the original's id from its digest so that a revisit can reference it without a lookup.
    original_id = _record_id(uuid.uuid5(archive_id, digest))
    fields = {
        "WARC-Type": "revisit" if role == "revisit" else "response",
        "WARC-Record-ID": (
            original_id if role == "original" else _record_id(uuid.uuid4())
        ),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": f"sha1:{format_sha1_digest(digest)}",
    }
    if role == "revisit":
        fields = fields | {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": original_id,
        }
        block = b""
    else:
        fields["Content-Type"], block = (
            "application/http;msgtype=response",
            build_http_response(payload, layout.chunk_bytes),
        )
    for record in _segment_record(fields, block, layout.segment_bytes):
        if len(record) >= 2**24:
            raise ValueError("a segment and its fields must stay below 16 MiB")
        yield (gzip.compress(record, _GZIP_LEVEL, mtime=0)[:-1],)


def write_warc(
    pages: DataFrame,
    output_dir: str,
    layout: WarcLayout = WarcLayout(),
    captured_at: datetime | None = None,
) -> None:
    """Write each row of `pages` (page_id, url, html) to a new directory as an individually gzipped WARC record.

    Payloads are deduplicated: the page with the largest id becomes the response and the rest become revisits. Null
    ids rank lowest, the largest URL breaks ties, and duplicate rows produce only one response. Null html is treated
    as empty, and a null id or URL omits that field. Other columns are ignored. Empty input produces an empty archive.

    Uses Spark's text writer, which commits files safely to any file system but names them `*.txt`. The writer
    requires a line separator, so it is given the zero byte that ends every gzip member under 16 MiB.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    encode = partial(_encode_page, layout, uuid.uuid4(), date)
    members = flat_map(
        _plan_records(pages, layout.min_revisit_bytes), encode, "member binary"
    )
    writer = members.select(F.col("member").cast("string")).write
    writer.option("maxRecordsPerFile", layout.records_per_file).text(
        output_dir, lineSep="\0"
    )


def _number(text: str | None) -> int | None:
    """Parse a field as a 64-bit integer, returning None if it is missing, malformed or out of range."""
    try:
        value = int(text or "")
    except ValueError:
        return None
    return value if -(2**63) <= value < 2**63 else None


def _split_payload(
    chunks: Iterator[bytes], expected_digest: str | None, piece_bytes: int
) -> Iterator[tuple]:
    """Yield (offset, bytes, digest, status) per payload piece. Only the last piece has the digest and final status."""
    sha1 = hashlib.sha1()
    offset = 0
    buffer = bytearray()
    try:
        for chunk in chunks:
            sha1.update(chunk)
            buffer += chunk
            while len(buffer) > piece_bytes:
                yield offset, bytes(buffer[:piece_bytes]), None, "continued"
                del buffer[:piece_bytes]
                offset += piece_bytes
    except FramingError:
        yield offset, None, None, "bad_framing"
        return
    digest = format_sha1_digest(sha1.digest())
    yield offset, bytes(buffer), digest, (
        "ok" if expected_digest in (None, digest) else "wrong_digest"
    )


def _record_rows(
    piece_bytes: int,
    fields: dict[str, str],
    block: BufferedIOBase,
    n_segments: int,
    status: str,
) -> Iterator[tuple]:
    """Convert a record to `RECORD_SCHEMA` rows. The block is decoded only if the incoming `status` is ok."""
    record_type = fields.get("warc-type")
    algorithm, _, expected_digest = (
        fields.get("warc-payload-digest", "").upper().partition(":")
    )
    expected_digest = (
        expected_digest if algorithm == "SHA1" and len(expected_digest) == 32 else None
    )
    if record_type == "revisit":
        pieces = [(0, None, expected_digest, status)]
    elif status != "ok":
        pieces = [(0, None, None, status)]
    else:
        is_http = fields.get("content-type", "").lower().startswith("application/http")
        pieces = _split_payload(
            iter_http_body(block) if is_http else read_remaining(block),
            expected_digest,
            piece_bytes,
        )
    id_fields = (
        fields.get("warc-record-id"),
        record_type,
        _number(fields.get("warc-page-id")),
    )
    capture_fields = (
        fields.get("warc-target-uri"),
        fields.get("warc-date"),
        fields.get("warc-refers-to"),
    )
    return ((*id_fields, *capture_fields, n_segments, *piece) for piece in pieces)


def _read_unsegmented_records(
    piece_bytes: int, path: str, content: bytes
) -> Iterator[tuple]:
    for fields, block in decode_records(content):
        if block is None:
            yield from _record_rows(
                piece_bytes, {"warc-target-uri": path}, BytesIO(), 0, "damaged_file"
            )
        elif "warc-segment-number" not in fields:
            yield from _record_rows(piece_bytes, fields, BytesIO(block), 1, "ok")


def _segment_rows(content: bytes) -> Iterator[tuple]:
    for fields, block in decode_records(content):
        if "warc-segment-number" in fields:
            origin_id = fields.get(
                "warc-segment-origin-id", fields.get("warc-record-id")
            )
            segment_number = _number(fields["warc-segment-number"])
            total_length = _number(fields.get("warc-segment-total-length"))
            yield origin_id, segment_number, total_length, (
                list(fields.items()) if segment_number == 1 else None
            ), block


def _verify_segments(segments: DataFrame) -> DataFrame:
    """Validate and sort each record's segments, adding the record's `n_segments` and `status`.

    Duplicate and conflicting versions of a segment are combined map-side, before the first shuffle.
    """
    content_hash = F.xxhash64("fields", "total", "block")
    is_valid = (F.col("number") >= 1) & (F.min(content_hash) == F.max(content_hash))
    window = Window.partitionBy("origin").orderBy("number")
    window = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    n_segments = F.count("*").over(window)
    total_length = F.max("total").over(window)
    in_sequence = (F.count_if("is_sound").over(window) == n_segments) & (
        F.max("number").over(window) == n_segments
    )
    status = (
        F.when(~in_sequence | F.isnull(total_length), "incomplete")
        .when(F.sum(F.length("block")).over(window) != total_length, "wrong_length")
        .otherwise("ok")
    )
    return (
        segments.groupBy("origin", "number")
        .agg(
            F.min_by(F.struct("fields", "total", "block"), content_hash).alias(
                "segment"
            ),
            is_valid.alias("is_sound"),
        )
        .select("origin", "number", "is_sound", "segment.*")
        .withColumns({"n_segments": n_segments, "status": status})
        .sortWithinPartitions("origin", "number")
        .select("origin", "n_segments", "status", "fields", "block")
    )


def _reassemble_records(piece_bytes: int, segments: Iterator[tuple]) -> Iterator[tuple]:
    for (origin_id, n_segments, status), record_segments in groupby(
        segments, key=lambda segment: segment[:3]
    ):
        *_, fields, first_block = next(record_segments)
        block = concat_blocks(
            chain([first_block], (segment[-1] for segment in record_segments))
        )
        yield from _record_rows(
            piece_bytes,
            dict(fields or [("warc-record-id", origin_id)]),
            block,
            n_segments,
            status,
        )


def read_warc(
    spark: SparkSession, path: str, piece_bytes: int = PIECE_BYTES
) -> DataFrame:
    """Read the plain or gzipped WARC files at `path` into one `RECORD_SCHEMA` row per logical record.

    Nothing is dropped silently. `status` is ok, incomplete (missing or conflicting segments), wrong_length,
    bad_framing or wrong_digest; of these, only ok and wrong_digest include a payload. A corrupt file is read up to
    the error, then yields a damaged_file row with the file path as `url`. Revisit records have no payload.

    A payload larger than `piece_bytes` is split into pieces, each with its `payload_offset`. The record's row holds
    the last piece and the digest of the full payload; earlier pieces get separate rows with `status` continued.

    Each task holds one compressed file at a time. Files are scanned twice, once for unsegmented records and once for
    segments, which is cheaper than persisting or shuffling all payloads.
    """
    if piece_bytes < 1:
        raise ValueError("a piece must hold at least one byte")
    files = spark.read.format("binaryFile").load(path)
    segment_schema = "origin string, number long, total long, fields array<array<string>>, block binary"
    segments = _verify_segments(
        flat_map(files.select("content"), _segment_rows, segment_schema)
    )
    unsegmented = flat_map(
        files.select("path", "content"),
        partial(_read_unsegmented_records, piece_bytes),
        RECORD_SCHEMA,
    )
    return unsegmented.union(
        map_rows(segments, partial(_reassemble_records, piece_bytes), RECORD_SCHEMA)
    )


def build_page_index(records: DataFrame) -> DataFrame:
    """Return each response and revisit from `read_warc` with the size and digest of its full payload.

    A revisit takes both from the response it references, and `refers_to` holds that response's page id. These values
    are null if the response is missing.
    """
    payload_bytes = F.col("payload_offset") + F.length("payload")
    records = checkpoint(
        records.filter(
            "record_type IN ('response', 'revisit') AND status != 'continued'"
        )
        .withColumn(
            "content", F.struct(payload_bytes.alias("payload_bytes"), "payload_digest")
        )
        .select(
            "record_id",
            "record_type",
            "page_id",
            "refers_to",
            "content",
            "n_segments",
            "status",
        )
    )
    responses = records.filter("record_type = 'response'")
    revisits = records.filter("record_type = 'revisit'")
    originals = (
        responses.groupBy("record_id")
        .agg(F.max(F.struct("page_id", "content")))
        .toDF("refers_to", "original")
    )
    resolved = salted_join(revisits, originals, "refers_to", salt_by="record_id")
    common_columns = ("n_segments", "status")
    return resolved.selectExpr(
        "page_id",
        "original.content.*",
        "record_type",
        "original.page_id AS refers_to",
        *common_columns,
    ).union(
        responses.selectExpr(
            "page_id", "content.*", "record_type", "NULL", *common_columns
        )
    )

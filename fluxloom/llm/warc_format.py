"""Encode and decode WARC/1.1 records (ISO 28500) and the HTTP responses they contain (RFC 9112)."""

from __future__ import annotations

import gzip
import re
import zlib
from base64 import b32encode
from collections.abc import Iterable, Iterator, Mapping
from io import BufferedIOBase, BufferedReader, BytesIO, RawIOBase
from urllib.parse import quote

_CRLF = b"\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
_IS_CHUNKED = re.compile(rb"transfer-encoding:.*\bchunked\s*", re.IGNORECASE)
_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")
_CONTROL_CHARACTERS = re.compile(r"[\x00-\x1f\x7f]")
_PART_BYTES = 2**20


class FramingError(ValueError):
    """Raised when data does not match its declared length or expected delimiters."""


class _ConcatenatedStream(RawIOBase):
    def __init__(self, blocks: Iterable[bytes]):
        self._rest = filter(None, blocks)
        self._block = BytesIO()

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        if bytes_read := self._block.readinto(buffer):
            return bytes_read
        self._block = BytesIO(next(self._rest, b""))
        return self._block.readinto(buffer)


def concat_blocks(blocks: Iterable[bytes]) -> BufferedIOBase:
    """Concatenate blocks into a stream that holds only one block in memory at a time."""
    return BufferedReader(_ConcatenatedStream(blocks))


def read_remaining(stream: BufferedIOBase) -> Iterator[bytes]:
    """Read the rest of a stream in small chunks."""
    return iter(lambda: stream.read1(_PART_BYTES), b"")


def _read_exactly(stream: BufferedIOBase, length: int) -> Iterator[bytes]:
    """Read exactly `length` bytes in small chunks, so that a corrupt length cannot cause an oversized allocation."""
    while length > 0 and (chunk := stream.read(min(length, _PART_BYTES))):
        length -= len(chunk)
        yield chunk
    if length:
        raise FramingError("the stated length is wrong")


def format_sha1_digest(digest: bytes) -> str:
    """Format a SHA-1 digest as uppercase base32, following the WARC convention."""
    return b32encode(digest).decode()


def build_http_response(payload: bytes, chunk_bytes: int) -> bytes:
    """Build an HTTP response for the payload using chunked transfer encoding."""
    chunks = (
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    )
    return b"".join(
        [
            _HTTP_HEAD,
            *(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in chunks),
            b"0\r\n\r\n",
        ]
    )


def iter_http_body(response: BufferedIOBase) -> Iterator[bytes]:
    """Stream an HTTP response body, stripping any chunk framing, chunk extensions and trailers."""
    is_chunked = False
    while (line := response.readline(_PART_BYTES)) not in (_CRLF, b"\n"):
        if not line:
            raise FramingError("the head does not end")
        is_chunked = is_chunked or bool(_IS_CHUNKED.fullmatch(line))
    if not is_chunked:
        yield from read_remaining(response)
        return
    while size_match := _CHUNK_SIZE.fullmatch(response.readline(_PART_BYTES)):
        if not (chunk_size := int(size_match[1], 16)):
            return
        yield from _read_exactly(response, chunk_size)
        if response.read(len(_CRLF)) != _CRLF:
            break
    raise FramingError("no chunk starts here")


def encode_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting fields that are None and percent-encoding control characters in values."""
    lines = (
        _CONTROL_CHARACTERS.sub(lambda match: quote(match[0]), f"{name}: {value}")
        for name, value in {**fields, "Content-Length": len(block)}.items()
        if value is not None
    )
    return _CRLF.join([b"WARC/1.1", *map(str.encode, lines), b"", block, b"", b""])


def _read_record(
    first_line: bytes, stream: BufferedIOBase
) -> tuple[dict[str, str], bytes]:
    if not first_line.startswith(b"WARC/"):
        raise FramingError("no record starts here")
    fields, name = {}, ""
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if name and line[0] in " \t":
            fields[name] += " " + line.strip(" \t")
        else:
            name, _, value = line.partition(":")
            fields[name := name.lower()] = value.strip(" \t")
    return fields, b"".join(
        _read_exactly(stream, int(fields.get("content-length", "")))
    )


def decode_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes | None]]:
    """Yield (fields, block) for each record in a plain or gzipped WARC file. Field names are lowercased.

    The file is decompressed incrementally. On corrupt input, yields a final `({}, None)` and stops.
    """
    stream = (
        gzip.open(BytesIO(archive))
        if archive.startswith(_GZIP_MAGIC)
        else BytesIO(archive)
    )
    try:
        for line in stream:
            if line.strip():
                yield _read_record(line, stream)
    except (ValueError, EOFError, gzip.BadGzipFile, zlib.error):
        yield {}, None

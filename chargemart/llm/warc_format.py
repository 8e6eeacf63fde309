"""Serialize and parse WARC 1.1 records (ISO 28500) and the HTTP responses they contain."""

from __future__ import annotations

import gzip
import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO

CRLF = b"\r\n"

_HTTP_HEAD = (
    b"HTTP/1.1 200 OK\r\n"
    b"Content-Type: text/html; charset=utf-8\r\n"
    b"Transfer-Encoding: chunked\r\n\r\n"
)
_IS_CHUNKED = re.compile(rb"^transfer-encoding:.*chunked", re.IGNORECASE | re.MULTILINE)
_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")


class MalformedRecordError(ValueError):
    """Raised when a WARC record or its HTTP response cannot be parsed."""


def build_http_response(payload: bytes | None, chunk_bytes: int) -> bytes:
    """Build a response with chunked transfer encoding, or headers only if ``payload`` is None."""
    if payload is None:
        return _HTTP_HEAD
    chunks = (
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    )
    encoded_chunks = (b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in chunks)
    return b"".join([_HTTP_HEAD, *encoded_chunks, b"0\r\n\r\n"])


def extract_http_payload(response: bytes) -> bytes:
    """Return the response body, decoded if chunked. Chunk extensions and trailers are skipped."""
    headers, separator, body = response.partition(CRLF * 2)
    if not separator:
        raise MalformedRecordError("the HTTP head has no end")
    if not _IS_CHUNKED.search(headers):
        return body
    chunks, offset = [], 0
    while size_match := _CHUNK_SIZE.match(body, offset):
        end = size_match.end() + int(size_match[1], 16)
        if end == size_match.end():
            return b"".join(chunks)
        if body[end : end + 2] != CRLF:
            break
        chunks.append(body[size_match.end() : end])
        offset = end + 2
    raise MalformedRecordError("the chunked framing is broken")


def segment_record(
    headers: Mapping[str, object], block: bytes, segment_bytes: int
) -> Iterator[bytes]:
    """Serialize a record, using continuation records if its block exceeds ``segment_bytes``."""
    if len(block) <= segment_bytes:
        yield _serialize_record(headers, block)
        return
    origin_id = headers["WARC-Record-ID"]
    yield _serialize_record(
        {**headers, "WARC-Segment-Number": 1}, block[:segment_bytes]
    )
    for segment_number, start in enumerate(
        range(segment_bytes, len(block), segment_bytes), 2
    ):
        is_last = start + segment_bytes >= len(block)
        continuation_headers = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": f"{origin_id.removesuffix('>')}#segment-{segment_number}>",
            "WARC-Date": headers["WARC-Date"],
            "WARC-Target-URI": headers["WARC-Target-URI"],
            "WARC-Segment-Origin-ID": origin_id,
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": len(block) if is_last else None,
        }
        yield _serialize_record(
            continuation_headers, block[start : start + segment_bytes]
        )


def gzip_member(record: bytes) -> bytes:
    """Compress a record as its own gzip member, following the WARC convention.

    The output always ends in a zero byte. A member's last byte is the most significant byte of
    its uncompressed size, so only very large records need an empty member appended.
    """
    member = gzip.compress(record, compresslevel=1, mtime=0)
    return member + gzip.compress(b"", mtime=0) if member[-1] else member


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield ``(headers, block)`` for each record, with header names lowercased."""
    while version := stream.readline():
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise MalformedRecordError("a record does not start with its version")
        headers, name = {}, ""
        while line := stream.readline().decode(errors="replace").rstrip():
            if line[0] in " \t":
                headers[name] = f"{headers.get(name, '')} {line.lstrip()}"
            else:
                name, _, value = line.partition(":")
                headers[name := name.lower()] = value.lstrip()
        length = parse_int_field(headers, "content-length")
        if (
            length is None
            or length < 0
            or len(block := _read_in_chunks(stream, length)) < length
        ):
            raise MalformedRecordError("a record is shorter than its Content-Length")
        yield headers, block


def parse_int_field(headers: Mapping[str, str], name: str) -> int | None:
    """Parse a header field as a signed 64-bit integer, or return None if missing or invalid."""
    value = headers.get(name, "")
    is_integer = len(value) <= 20 and value.removeprefix("-").isdecimal()
    return int(value) if is_integer and -(2**63) <= int(value) < 2**63 else None


def _read_in_chunks(stream: BinaryIO, length: int) -> bytes:
    """Read up to ``length`` bytes in chunks, so a corrupt length cannot force a huge allocation."""
    chunks = []
    while length and (chunk := stream.read(min(length, 1 << 24))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def _serialize_record(headers: Mapping[str, object], block: bytes) -> bytes:
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    header_text = f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n"
    return b"".join([header_text.encode(), block, CRLF, CRLF])

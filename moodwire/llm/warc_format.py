"""Encode and parse WARC 1.1 records (ISO 28500) and chunked HTTP bodies (RFC 9112)."""

from __future__ import annotations

import gzip
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

CRLF = b"\r\n"
BLANK_LINE = 2 * CRLF
GZIP_MAGIC = b"\x1f\x8b"
HTTP_HEAD = CRLF.join(
    [
        b"HTTP/1.1 200 OK",
        b"Content-Type: text/html; charset=utf-8",
        b"Transfer-Encoding: chunked",
    ]
)
CHUNKED_HEADER_PATTERN = re.compile(
    rb"^transfer-encoding:[^\r\n]*chunked", re.IGNORECASE | re.MULTILINE
)
CHUNK_SIZE_PATTERN = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")


class MalformedDataError(ValueError):
    """Raised when input bytes are malformed. The message is a code identifying the error."""


def encode_gzip_record(
    fields: Mapping[str, object], block: bytes, compression_level: int
) -> bytes:
    """Encode a record as a separate gzip member, so that readers can seek to it."""
    field_lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    header = f"WARC/1.1\r\n{field_lines}Content-Length: {len(block)}\r\n\r\n".encode()
    return zlib.compress(header + block + BLANK_LINE, compression_level, wbits=31)


def read_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield ``(fields, block)`` per record of a plain or gzipped file, with lowercase field names."""
    stream = io.BytesIO(archive)
    if archive.startswith(GZIP_MAGIC):
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream), 2**16)
    try:
        for line in stream:
            if line.strip():
                yield _read_record(line, stream)
    except (EOFError, gzip.BadGzipFile, zlib.error) as error:
        raise MalformedDataError("bad_gzip") from error


def build_http_response(payload: bytes, chunk_bytes: int) -> bytes:
    """Wrap a payload in an HTTP response with chunked transfer encoding."""
    chunks = [
        payload[offset : offset + chunk_bytes]
        for offset in range(0, len(payload), chunk_bytes)
    ]
    encoded_chunks = (b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])
    return b"".join([HTTP_HEAD, BLANK_LINE, *encoded_chunks])


def extract_http_payload(response: bytes) -> bytes:
    """Return the body of an HTTP response, without chunk sizes, chunk extensions or trailers."""
    headers, separator, body = response.partition(BLANK_LINE)
    if not separator:
        raise MalformedDataError("bad_http")
    if not CHUNKED_HEADER_PATTERN.search(headers):
        return body
    chunks, offset = [], 0
    while size_match := CHUNK_SIZE_PATTERN.match(body, offset):
        end = size_match.end() + int(size_match[1], 16)
        if end == size_match.end():
            return b"".join(chunks)
        if body[end : end + 2] != CRLF:
            break
        chunks.append(body[size_match.end() : end])
        offset = end + 2
    raise MalformedDataError("bad_chunks")


def _read_record(version_line: bytes, stream: BinaryIO) -> tuple[dict[str, str], bytes]:
    if not version_line.startswith(b"WARC/"):
        raise MalformedDataError("bad_header")
    fields: dict[str, str] = {}
    name = ""
    while (line := stream.readline().decode(errors="replace")).strip():
        if line[0] in " \t" and name:
            fields[name] = f"{fields[name]} {line.strip()}".strip()
        else:
            name, _, value = line.partition(":")
            fields[name := name.lower()] = value.strip()
    if not re.fullmatch(r"\d{1,10}", fields.get("content-length", "")):
        raise MalformedDataError("bad_header")
    block = stream.read(int(fields["content-length"]))
    if stream.read(len(BLANK_LINE)) != BLANK_LINE:
        raise MalformedDataError("truncated")
    return fields, block

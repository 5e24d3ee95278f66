"""Decode the transfer and content encodings of archived HTTP messages (RFC 9110 and 9112)."""

from __future__ import annotations

import gzip
import io
import re
import zlib

# Guard against decompression bombs: a few kilobytes can expand beyond an executor's memory.
MAX_INFLATED_BYTES = 256 << 20

_CHUNK_HEADER = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\n]*)?\r?\n")
_LINE_END = re.compile(rb"\r?\n")


def decode_http_body(http_headers: str | None, payload: bytes) -> bytes | None:
    """Decode the chunked, gzip and deflate encodings of ``payload``.

    Return None if it is corrupt, uses an unsupported encoding, or decompresses to more than
    ``MAX_INFLATED_BYTES``. An empty payload is returned unchanged, because WARC revisit records
    keep the headers but omit the body.
    """
    if not http_headers or not payload:
        return payload
    encodings = [
        *_parse_encodings(http_headers, "content"),
        *_parse_encodings(http_headers, "transfer"),
    ]
    if not _DECODERS.keys() >= set(encodings):
        return None
    try:
        for encoding in reversed(encodings):
            payload = _DECODERS[encoding](payload)
    except (ValueError, EOFError, gzip.BadGzipFile, zlib.error):
        return None
    return payload


def _parse_encodings(http_headers: str, kind: str) -> list[str]:
    """Return the content or transfer encodings in the order they were applied."""
    values = re.findall(rf"^{kind}-encoding:(.*)", http_headers.lower(), re.MULTILINE)
    return " ".join(values).replace(",", " ").split()


def _decode_chunked(data: bytes) -> bytes:
    chunks, position = [], 0
    while header := _CHUNK_HEADER.match(data, position):
        size = int(header[1], 16)
        if size == 0:
            return b"".join(chunks)
        stop = min(header.end() + size, len(data))
        if not (line_end := _LINE_END.match(data, stop)):
            break
        chunks.append(data[header.end() : stop])
        position = line_end.end()
    raise ValueError("the last chunk is missing")


def _gunzip(data: bytes) -> bytes:
    body = io.BytesIO()
    with gzip.GzipFile(fileobj=io.BytesIO(data)) as gzip_file:
        while chunk := gzip_file.read1():
            body.write(chunk)
            if body.tell() > MAX_INFLATED_BYTES:
                raise ValueError("the body is too large")
    return body.getvalue()


def _inflate(data: bytes) -> bytes:
    """Decompress zlib or raw deflate data, since some servers omit the required zlib header."""
    header = int.from_bytes(data[:2])
    has_header = header & 0x0F00 == 0x0800 and header % 31 == 0
    decompressor = zlib.decompressobj(zlib.MAX_WBITS if has_header else -zlib.MAX_WBITS)
    body = decompressor.decompress(data, MAX_INFLATED_BYTES + 1)
    if not decompressor.eof or len(body) > MAX_INFLATED_BYTES:
        raise ValueError("the body is cut off or too large")
    return body


_DECODERS = {
    "chunked": _decode_chunked,
    "deflate": _inflate,
    "gzip": _gunzip,
    "identity": bytes,
    "x-gzip": _gunzip,
}

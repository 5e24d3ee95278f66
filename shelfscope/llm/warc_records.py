"""Encode and parse WARC records (ISO 28500): headers followed by a length-delimited content block.

Parsed header names are normalized to snake_case, e.g. ``warc_target_uri``.
"""

from __future__ import annotations

import io
import re
from collections.abc import Mapping
from typing import BinaryIO
from urllib.parse import quote

_ACRONYMS = {"warc", "id", "ip", "uri"}
_CONTROL_CHARS = re.compile(r"[\x00-\x1f\x7f]")
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_HTTP_CONTENT_TYPE = "application/http"
_MAX_LINE_BYTES = 1 << 24

# Read blocks in chunks so that a corrupt Content-Length cannot trigger a huge allocation.
_PART_BYTES = 1 << 24


def to_header_name(column: str) -> str:
    """Convert a column name to its conventional header name, e.g. ``WARC-Target-URI``."""
    words = column.lower().split("_")
    return "-".join(
        word.upper() if word in _ACRONYMS else word.title() for word in words
    )


def encode_record(
    headers: Mapping[str, object], http_headers: str | None, payload: bytes | None
) -> bytes:
    """Serialize a record, omitting null headers and percent-encoding control characters in values.

    If ``http_headers`` is given, the block is an HTTP message and the content type defaults to
    ``application/http``.
    """
    block = payload or b""
    if http_headers is not None:
        block = http_headers.encode("latin-1") + b"\r\n\r\n" + block
        headers = {
            **headers,
            "Content-Type": headers.get("Content-Type") or _HTTP_CONTENT_TYPE,
        }
    lines = [
        f"{name}: {_CONTROL_CHARS.sub(lambda match: quote(match[0]), str(value))}\r\n"
        for name, value in {**headers, "Content-Length": len(block)}.items()
        if value is not None
    ]
    return b"".join(
        [b"WARC/1.1\r\n", "".join(lines).encode(), b"\r\n", block, b"\r\n\r\n"]
    )


def read_next_headers(archive: BinaryIO) -> dict[str, str] | None:
    """Read the next record's headers, or return None at EOF.

    The caller must then call ``read_block`` or ``skip_block``. All three functions raise
    ``ValueError`` on invalid record framing.
    """
    while line := archive.readline(_MAX_LINE_BYTES):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"expected a record, but found {line[:40]!r}")
        headers = _read_headers(archive)
        if not headers.get("content_length", "").isdecimal():
            raise ValueError("a record does not state its length")
        return headers
    return None


def read_block(archive: BinaryIO, headers: Mapping[str, str]) -> bytes:
    """Read the content block that follows ``headers``."""
    chunks = []
    remaining = int(headers["content_length"])
    while remaining and (chunk := archive.read(min(remaining, _PART_BYTES))):
        chunks.append(chunk)
        remaining -= len(chunk)
    _expect_record_end(archive)
    return b"".join(chunks)


def skip_block(archive: BinaryIO, headers: Mapping[str, str]) -> None:
    """Seek past the content block that follows ``headers``."""
    archive.seek(int(headers["content_length"]), io.SEEK_CUR)
    _expect_record_end(archive)


def split_block(headers: Mapping[str, str], block: bytes) -> tuple[str | None, bytes]:
    """Split a block into its HTTP headers, including the status line, and its payload.

    Returns ``(None, block)`` if the block is not an HTTP message.
    """
    if not headers.get("content_type", "").lower().startswith(_HTTP_CONTENT_TYPE):
        return None, block
    http_headers, *payload = _BLANK_LINE.split(block, maxsplit=1)
    return http_headers.decode("latin-1"), b"".join(payload)


def _expect_record_end(archive: BinaryIO) -> None:
    if archive.readline(2) not in (b"\r\n", b"\n"):
        raise ValueError("a record does not end where its length says")


def _read_headers(archive: BinaryIO) -> dict[str, str]:
    """Parse headers, unfolding continuation lines and keeping the last value of any duplicate."""
    headers, name = {}, None
    while (
        line := archive.readline(_MAX_LINE_BYTES)
        .decode(errors="replace")
        .rstrip("\r\n")
    ):
        if name and line[0] in " \t":
            headers[name] += " " + line.strip(" \t")
        else:
            name, _, value = line.partition(":")
            name = name.strip().lower().replace("-", "_")
            headers[name] = value.strip(" \t")
    return headers

"""Test HTTP body decoding on synthetic messages, some of them deliberately malformed."""

import gzip
import zlib
from itertools import batched

import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelfscope.llm import http_bodies
from shelfscope.llm.http_bodies import decode_http_body


def chunked(data):
    chunks = (
        b"%x;note\r\n%s\r\n" % (len(chunk), bytes(chunk)) for chunk in batched(data, 11)
    )
    return b"".join(chunks) + b"0\r\nExpires: never\r\n\r\n"


ENCODERS = [
    ("identity", bytes),
    ("GZIP", gzip.compress),
    ("x-gzip", lambda data: gzip.compress(data[:3]) + gzip.compress(data[3:])),
    ("deflate", zlib.compress),
    ("deflate", lambda data: zlib.compress(data, wbits=-zlib.MAX_WBITS)),
]


@given(st.binary(), st.lists(st.sampled_from(ENCODERS), max_size=3), st.booleans())
def test_round_trip(body, encoders, is_chunked):
    headers = ["HTTP/1.1 200 OK", "X-Old-Content-Encoding: br"]
    payload = body
    for _, encode in encoders:
        payload = encode(payload)
    if is_chunked:
        headers.append("transfer-encoding:chunked")
        payload = chunked(payload)
    headers.append("Content-Encoding: " + ", ".join(name for name, _ in encoders))
    assert decode_http_body("\r\n".join(headers), payload) == body


@pytest.mark.parametrize(
    ("coding", "payload"),
    [
        pytest.param("br", b"abc", id="unknown coding"),
        pytest.param("chunked", b"3\r\nabc\r\n", id="no last chunk"),
        pytest.param("chunked", b"f" * 40 + b"\r\nabc\r\n0\r\n\r\n", id="false size"),
        pytest.param("gzip", b"abc", id="not compressed"),
        pytest.param("gzip", gzip.compress(b"abc")[:-5], id="cut gzip"),
        pytest.param("deflate", zlib.compress(b"abc")[:-5], id="cut deflate"),
        pytest.param("gzip", gzip.compress(bytes(101)), id="large gzip"),
        pytest.param("deflate", zlib.compress(bytes(101)), id="large deflate"),
    ],
)
def test_undecodable_or_oversized_body_returns_none(monkeypatch, coding, payload):
    monkeypatch.setattr(http_bodies, "MAX_INFLATED_BYTES", 100)
    assert decode_http_body(f"Transfer-Encoding: {coding}", payload) is None


def test_unencoded_or_empty_payload_is_unchanged():
    assert decode_http_body(None, b"abc") == b"abc"
    assert decode_http_body("Content-Encoding: gzip", b"") == b""

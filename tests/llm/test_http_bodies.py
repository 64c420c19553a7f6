"""Tests for HTTP body decoding. All responses are synthetic, and some are deliberately malformed."""

import gzip
import zlib

import pytest

from tallyhouse.llm.http_bodies import decode_http_body

TEXT = "<p>Grüße, “you”\r\n0\r\n"
CHUNKED = "Transfer-Encoding: chunked"
ZIPPED = "content-encoding: x-gzip"


def encode_chunked(data: bytes) -> bytes:
    chunks = [data[offset : offset + 11] for offset in range(0, len(data), 11)]
    return (
        b"".join(b"%X;note\r\n%s\r\n" % (len(chunk), chunk) for chunk in chunks)
        + b"0\r\nExpires: never\r\n\r\n"
    )


@pytest.mark.parametrize(
    ("headers", "body", "text"),
    [
        ([], TEXT.encode(), TEXT),
        ([CHUNKED], encode_chunked(TEXT.encode()), TEXT),
        ([CHUNKED, ZIPPED], encode_chunked(gzip.compress(TEXT.encode())), TEXT),
        (["Content-Encoding: deflate"], zlib.compress(TEXT.encode()), TEXT),
        ([CHUNKED, ZIPPED], TEXT.encode(), TEXT),
        ([CHUNKED, ZIPPED], b"", ""),
        ([CHUNKED], b"F" * 30 + b"\r\ncut short", "cut short"),
        ([ZIPPED], gzip.compress(TEXT.encode())[:-8], TEXT),
        (
            ['Content-Type: text/html; charset="ISO-8859-1"'],
            TEXT.encode("cp1252"),
            TEXT,
        ),
        (["Content-Type: text/html; charset=latin1"], TEXT.encode("utf-16"), TEXT),
        (
            ["Content-Type: text/html; charset=none"],
            "<meta charset=sjis>語".encode("sjis"),
            "<meta charset=sjis>語",
        ),
        (["Content-Type: text/html; charset=hex"], b"a\xffb", "a�b"),
        (["Content-Type: text/html; charset=utf-7"], b"a+2AA-b", "a?b"),
    ],
    ids=[
        "plain",
        "chunks",
        "chunks of gzip",
        "deflate",
        "decoded by the crawler",
        "empty",
        "cut chunk",
        "cut gzip",
        "sent charset",
        "byte order mark",
        "meta charset",
        "no text encoding",
        "half a pair",
    ],
)
def test_decodes_body_according_to_headers(headers, body, text):
    assert (
        decode_http_body("\r\n".join(["HTTP/1.1 200 OK", *headers]).encode(), body)
        == text
    )

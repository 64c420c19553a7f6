"""Decode archived HTTP response bodies to text. Crawlers store them in their raw wire format."""

import codecs
import io
import re
import zlib
from contextlib import suppress

_CHUNKED = re.compile(rb"^transfer-encoding:.*\bchunked", re.IGNORECASE | re.MULTILINE)
_CHUNK_SIZE = re.compile(rb"([0-9a-fA-F]+)[ \t]*(?:;.*)?\r?\n")
_COMPRESSED = re.compile(
    rb"^content-encoding:.*\b(?:gzip|deflate)", re.IGNORECASE | re.MULTILINE
)
_GZIP_OR_ZLIB_WBITS = 47

_HEADER_CHARSET = re.compile(
    rb"""^content-type:.*?charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE | re.MULTILINE
)
_META_CHARSET = re.compile(
    rb"""<meta[^>]+?charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE
)
# HTML requires a page to declare its encoding within this many bytes of the start.
_CHARSET_PRESCAN_BYTES = 1024
_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}
# Browsers decode these charsets as their common supersets, and pages rely on that.
_CHARSET_SUPERSETS = {
    "ascii": "cp1252",
    "iso8859-1": "cp1252",
    "gb2312": "gb18030",
    "shift_jis": "cp932",
    "euc_kr": "cp949",
}


def decode_http_body(headers: bytes, body: bytes) -> str:
    """Dechunk, decompress and decode a response body according to its HTTP ``headers``.

    Some crawlers dechunk and decompress the body but keep the original headers, so either step is skipped if the body
    doesn't match them. A truncated body yields partial text. The charset comes from the byte order mark, the headers
    or a ``<meta>`` element, in that order, and defaults to UTF-8. Invalid bytes are replaced with U+FFFD.
    """
    if _CHUNKED.search(headers) and _CHUNK_SIZE.match(body):
        body = _decode_chunked(body)
    if _COMPRESSED.search(headers):
        with suppress(zlib.error):
            body = zlib.decompressobj(_GZIP_OR_ZLIB_WBITS).decompress(body)

    bom_charsets = (
        encoding for bom, encoding in _BYTE_ORDER_MARKS.items() if body.startswith(bom)
    )
    declared_charsets = _HEADER_CHARSET.findall(headers) + _META_CHARSET.findall(
        body, 0, _CHARSET_PRESCAN_BYTES
    )
    for charset in (*bom_charsets, *map(bytes.decode, declared_charsets)):
        with suppress(LookupError, UnicodeError):
            text = body.decode(
                _CHARSET_SUPERSETS.get(codecs.lookup(charset).name, charset),
                errors="replace",
            )
            # Some encodings, such as UTF-7, can produce lone surrogates, which are invalid in Spark strings.
            return text.encode(errors="replace").decode()
    return body.decode(errors="replace")


def _decode_chunked(body: bytes) -> bytes:
    stream, chunks = io.BytesIO(body), []
    while (size_match := _CHUNK_SIZE.fullmatch(stream.readline())) and (
        size := int(size_match[1], 16)
    ):
        chunks.append(stream.read(min(size, len(body))))
        stream.readline()
    return b"".join(chunks)

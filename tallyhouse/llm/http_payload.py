"""Decode archived HTTP response bodies to text."""

from __future__ import annotations

import codecs
import re
import zlib
from contextlib import suppress

import pyarrow as pa

from tallyhouse.llm.warc import Message

_CHARSET = re.compile(r"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)
_CHUNK_SIZE = re.compile(rb"\s*([0-9A-Fa-f]{1,15})[^\n]*\n")
_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}
# HTML requires a page to declare its encoding within this many bytes.
_DECLARATION_BYTES = 1024
# Like browsers, decode these charsets as their supersets, which is what pages declaring them actually use.
_CHARSET_SUPERSETS = {
    "ascii": "cp1252",
    "iso8859-1": "cp1252",
    "gb2312": "gb18030",
    "shift_jis": "cp932",
    "euc_kr": "cp949",
}
_ZLIB_AUTODETECT_WBITS = 32 + zlib.MAX_WBITS
_ARROW_CODECS = {"br": "brotli", "zstd": "zstd"}


class PayloadDecodeError(ValueError):
    """Raised when a body's transfer or content encoding cannot be decoded."""


def dechunk_body(response: Message) -> bytes:
    """Decode chunked transfer encoding, if present. Some crawlers dechunk the body but keep the header."""
    body = response.body
    if "chunked" not in response.fields.get("transfer-encoding", "").lower():
        return body
    chunks, offset = [], 0
    while size_match := _CHUNK_SIZE.match(body, offset):
        if not (size := int(size_match[1], 16)):
            return b"".join(chunks)
        offset = size_match.end() + size
        chunks.append(body[size_match.end() : offset])
    return b"".join(chunks) if chunks else body


def decode_payload(response: Message) -> str:
    """The unpacked body in the charset of its byte order mark, header or meta tag, or else UTF-8."""
    content = dechunk_body(response)
    for encoding in reversed(
        response.fields.get("content-encoding", "").lower().split(",")
    ):
        content = _decompress(content, encoding.strip())
    bom_charsets = [
        name for bom, name in _BYTE_ORDER_MARKS.items() if content.startswith(bom)
    ]
    declarations = f"{response.fields.get('content-type', '')} {content[:_DECLARATION_BYTES].decode('latin-1')}"
    for charset in bom_charsets or (
        match[1] for match in _CHARSET.finditer(declarations)
    ):
        try:
            return content.decode(
                _CHARSET_SUPERSETS.get(codecs.lookup(charset).name, charset),
                errors="replace",
            )
        except (LookupError, UnicodeError):
            continue
    return content.decode(errors="replace")


def _decompress(content: bytes, encoding: str) -> bytes:
    if encoding in ("", "identity") or not content:
        return content
    if encoding in _ARROW_CODECS:
        with suppress(OSError):
            return pa.CompressedInputStream(
                pa.BufferReader(content), _ARROW_CODECS[encoding]
            ).read()
    if encoding in ("gzip", "x-gzip", "deflate"):
        for wbits in (_ZLIB_AUTODETECT_WBITS, -zlib.MAX_WBITS):
            with suppress(zlib.error):
                return zlib.decompress(content, wbits)
    raise PayloadDecodeError(f"cannot undo content encoding {encoding}")

"""Read and write web archives (WARC, ISO 28500) as DataFrames with one binary ``record`` per row.

A record consists of a version line, headers, an empty line and a content block. The two CRLFs that terminate it
in a file are not included in the row.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.workers import map_batches

VERSION = "WARC/1.1"
RECORD_END = "\r\n\r\n"

_BATCH_BYTES = 4 << 20
_GZIP_MAGIC = b"\x1f\x8b"
_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_EMPTY_LINE = re.compile(rb"\n\r?\n")
_HEADER_CONTINUATION = re.compile(r"\r?\n[ \t]+")
_HEADER = re.compile(r"^([^:\r\n]+):[ \t]*([^\r\n]*)", re.MULTILINE)
_LENGTH = re.compile(r"[0-9]{1,18}")


class MalformedRecord(ValueError):
    """Raised when a WARC record is invalid or truncated."""


class Message(NamedTuple):
    """A WARC record or an HTTP message. ``fields`` maps each lowercase header name to its first value."""

    first_line: str
    headers: list[tuple[str, str]]
    fields: dict[str, str]
    body: bytes


def parse_message(raw: bytes) -> Message:
    """Split a message at the first empty line and unfold its headers, preserving order, case and duplicates."""
    head, *body = _EMPTY_LINE.split(raw, maxsplit=1)
    first_line, _, header_text = _HEADER_CONTINUATION.sub(
        " ", head.decode(errors="replace")
    ).partition("\n")
    headers = [(name, value.rstrip()) for name, value in _HEADER.findall(header_text)]
    fields = {name.lower(): value for name, value in reversed(headers)}
    return Message(first_line.rstrip(), headers, fields, b"".join(body))


def parse_record(raw: bytes) -> Message:
    """Parse a WARC record and trim its body to the declared ``Content-Length``."""
    record = parse_message(raw)
    length = _block_length(record)
    if len(record.body) < length:
        raise MalformedRecord("block cut short")
    return record._replace(body=record.body[:length])


def format_record(headers: Iterable[tuple[str, str | None]], block: bytes) -> bytes:
    """Serialize a WARC record, omitting headers without a value and adding ``Content-Length``."""
    lines = [
        VERSION,
        *(f"{name}: {value}" for name, value in headers if value),
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join([*lines, "", ""]).encode() + block


def compute_digest(content: bytes) -> str:
    """Return the SHA-1 digest in the conventional WARC format, ``sha1:<base32>``."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def digest_matches(labelled_digest: str | None, content: bytes) -> bool | None:
    """Verify ``content`` against a hex, base32 or base64 digest.

    Returns None if the digest is missing or its algorithm is unsupported.
    """
    label, _, expected = (labelled_digest or "").partition(":")
    if (algorithm := label.lower().replace("-", "")) not in _ALGORITHMS:
        return None
    actual = hashlib.new(algorithm, content).digest()
    expected = expected.rstrip("=")
    return (
        expected.lower() == actual.hex()
        or expected.upper() == base64.b32encode(actual).decode().rstrip("=")
        or expected == base64.b64encode(actual).decode().rstrip("=")
    )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped archives into rows of ``file``, ``position`` and ``record``.

    Archives are not splittable, so a task loads a whole file's raw bytes and extracts one record at a time. A
    truncated or malformed file ends with a row whose ``record`` is null.
    """

    def extract_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            {"file": pa.string(), "position": pa.int64(), "record": pa.binary()}
        )
        for batch in batches:
            for file_path, content in zip(batch["path"].to_pylist(), batch["content"]):
                rows, buffered_bytes = [], 0
                for position, record in enumerate(_split_archive(content.as_buffer())):
                    rows.append(
                        {"file": file_path, "position": position, "record": record}
                    )
                    buffered_bytes += len(record or b"")
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, buffered_bytes = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    files_df = spark.read.format("binaryFile").load(path).select("path", "content")
    return map_batches(
        files_df, extract_records, "file string, position bigint, record binary"
    )


def write_warc(records_df: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write the non-null ``record`` values to a new directory, one archive per partition.

    Spark's text writer passes bytes through unchanged, and its commit protocol prevents duplicates on task retries.
    """
    output_df = records_df.filter(F.isnotnull("record")).select(
        F.col("record").cast("string")
    )
    output_df.write.text(path, compression=compression, lineSep=RECORD_END)


def _block_length(record: Message) -> int:
    if not record.first_line.startswith("WARC/"):
        raise MalformedRecord("no version line")
    if not _LENGTH.fullmatch(length := record.fields.get("content-length", "")):
        raise MalformedRecord("no length")
    return int(length)


def _split_archive(content: pa.Buffer) -> Iterator[bytes | None]:
    stream: BinaryIO = io.BufferedReader(pa.BufferReader(content))
    if stream.peek(2).startswith(_GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream)
    try:
        header_lines = []
        for line in stream:
            if line.strip():
                header_lines.append(line)
            elif header_lines:
                parts, header_lines = [*header_lines, line], []
                remaining_bytes = _block_length(parse_message(b"".join(parts)))
                while remaining_bytes and (
                    part := stream.read(min(remaining_bytes, _BATCH_BYTES))
                ):
                    parts.append(part)
                    remaining_bytes -= len(part)
                yield None if remaining_bytes else b"".join(parts)
        if header_lines:
            yield None
    except (MalformedRecord, EOFError, gzip.BadGzipFile, zlib.error):
        yield None

"""Derive metadata and plain-text records from WARC response records.

Both reference the source response by record ID, URI and date, and include its digests. Their own IDs are derived
deterministically from the response's, so task retries and reruns write identical records. No shuffle is required.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame

from tallyhouse.llm import warc
from tallyhouse.llm.html_blocks import parse_page
from tallyhouse.llm.http_payload import PayloadDecodeError, decode_payload, dechunk_body
from tallyhouse.llm.rows import flat_map_text_batches

_HTML_TYPES = ("text/html", "application/xhtml+xml", "")


class DerivedRecord(NamedTuple):
    """An output row of :func:`derive_records`."""

    warc_type: str | None = None
    record_id: str | None = None
    refers_to: str | None = None
    target_uri: str | None = None
    block_digest: str | None = None
    source_payload_digest: str | None = None
    problem: str | None = None
    record: bytes | None = None


def derive_records(records_df: DataFrame) -> DataFrame:
    """Derive a ``metadata`` record for each response in ``record``, plus a ``conversion`` record for HTML or text.

    The metadata block is JSON with all WARC and HTTP headers in their original order, the digest validation
    results, and the page's title and links. The conversion block is all visible text, one block per line. The
    output schema follows :class:`DerivedRecord`.

    Other record types are skipped. A null, empty or malformed record produces one row with only ``problem`` set.
    A digest mismatch or undecodable body is reported in ``problem`` on the records that could still be derived. An
    empty page produces an empty conversion, and responses are not deduplicated. Other input columns are ignored.
    """
    schema = ", ".join(
        f"{name} {'binary' if name == 'record' else 'string'}"
        for name in DerivedRecord._fields
    )
    return flat_map_text_batches(records_df, _derive_batch, schema, "record")


def _derive_batch(records: list[bytes]) -> dict:
    rows = []
    for raw in records:
        try:
            source = warc.parse_record(raw)
            if source.fields.get("warc-type", "").lower() == "response":
                rows += _derive_from_record(source)
        except warc.MalformedRecord as error:
            rows.append(DerivedRecord(problem=str(error)))
    return {
        name: [row[i] for row in rows] for i, name in enumerate(DerivedRecord._fields)
    }


def _derive_from_record(source: warc.Message) -> Iterator[DerivedRecord]:
    source_id, uri, date = (
        source.fields.get(f"warc-{name}")
        for name in ("record-id", "target-uri", "date")
    )
    if not source_id:
        raise warc.MalformedRecord("no record id")
    is_http = source.body.startswith(b"HTTP/")
    response = warc.parse_message(source.body) if is_http else source
    block_digest, payload_digest = (
        source.fields.get(f"warc-{name}-digest") for name in ("block", "payload")
    )
    digest_checks = {
        "block": warc.digest_matches(block_digest, source.body),
        # Crawlers differ in whether they compute the digest before or after dechunking.
        "payload": warc.digest_matches(payload_digest, response.body)
        or warc.digest_matches(payload_digest, dechunk_body(response)),
    }
    problems = [
        f"{name} digest differs"
        for name, matches in digest_checks.items()
        if matches is False
    ]
    try:
        text, page_metadata = _read_content(response)
    except PayloadDecodeError as error:
        text, page_metadata = None, None
        problems.append(str(error))

    def build_record(
        warc_type: str,
        content_type: str,
        block: bytes,
        *extra_headers: tuple[str, str | None],
    ) -> DerivedRecord:
        record_id = _derived_id(source_id, warc_type)
        digest = warc.compute_digest(block)
        headers = [
            ("WARC-Type", warc_type),
            ("WARC-Record-ID", record_id),
            ("WARC-Date", date),
            ("WARC-Target-URI", uri),
            ("WARC-Refers-To", source_id),
            *extra_headers,
            ("WARC-Source-Block-Digest", block_digest),
            ("WARC-Source-Payload-Digest", payload_digest),
            ("WARC-Block-Digest", digest),
            ("Content-Type", content_type),
        ]
        problem = "; ".join(problems) or None
        record = warc.format_record(headers, block)
        return DerivedRecord(
            warc_type,
            record_id,
            source_id,
            uri,
            digest,
            payload_digest,
            problem,
            record,
        )

    metadata = {
        "warc": {"version": source.first_line, "headers": source.headers},
        "http": (
            {"status": response.first_line, "headers": response.headers}
            if is_http
            else None
        ),
        "payload_bytes": len(response.body),
        "digests_match": digest_checks,
        "page": page_metadata,
    }
    conversion = DerivedRecord()
    if text is not None:
        conversion = build_record(
            "conversion", "text/plain; charset=utf-8", text.encode(errors="replace")
        )
    concurrent_to_header = ("WARC-Concurrent-To", conversion.record_id)
    yield build_record(
        "metadata",
        "application/json",
        json.dumps(metadata).encode(),
        concurrent_to_header,
    )
    if conversion.record:
        yield conversion


def _read_content(response: warc.Message) -> tuple[str | None, dict | None]:
    """Return the response's text and HTML page metadata (title and links), each None if not applicable."""
    media_type = (
        response.fields.get("content-type", "").partition(";")[0].strip().lower()
    )
    if media_type in _HTML_TYPES:
        page = parse_page(decode_payload(response))
        return "\n".join(block.text for block in page.blocks), {
            "title": page.title,
            "links": page.links,
        }
    return decode_payload(response) if media_type == "text/plain" else None, None


def _derived_id(source_id: str, warc_type: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{source_id}#{warc_type}')}>"

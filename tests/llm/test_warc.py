import gzip
import hashlib
import json

import pyarrow as pa
import pytest

from tallyhouse.llm import warc
from tallyhouse.llm.derivatives import derive_records
from tallyhouse.llm.http_payload import decode_payload
from tallyhouse.operators.frames import from_rows
from tests.llm.corpus import with_conflicting_columns
from tests.support import to_multiset, get_physical_plan

# All records in this module, including the malformed ones, are synthetic.
PAGE = "<title>Caf&eacute;</title><p>Über <a href='/a?x=1&amp;y=2'>uns</a><script>x()</script><p>WARC/1.1".encode()


def build_http_response(body: bytes, *headers: str) -> bytes:
    return "\r\n".join(["HTTP/1.1 200 OK", *headers, "", ""]).encode() + body


def build_warc_record(
    name: str, body: bytes, *headers: str, kind: str = "response"
) -> bytes:
    block = build_http_response(body, *headers)
    fields = {
        "WARC-Type": kind,
        "WARC-Record-ID": name and f"<urn:test:{name}>",
        "WARC-Date": "2025-01-02T03:04:05Z",
        "WARC-Target-URI": f"https://site.example/{name}",
        "WARC-Block-Digest": warc.compute_digest(block),
        "WARC-Payload-Digest": f"sha256:{hashlib.sha256(body).hexdigest()}",
    }
    return warc.format_record(fields.items(), block)


def table(spark, records):
    return from_rows(spark, [(record,) for record in records], "record binary")


def test_metadata_and_conversion_records_refer_to_source_response(spark):
    source = build_warc_record(
        "a", PAGE, "Content-Type: text/html", "X-Seen: 1", "X-Seen: 2\r\n  folded"
    )
    derived_df = derive_records(with_conflicting_columns(table(spark, [source])))
    assert "Exchange" not in get_physical_plan(derived_df)
    original, metadata, conversion = map(
        warc.parse_record, [source, *(row.record for row in derived_df.collect())]
    )
    assert conversion.body.decode() == "Über uns\nWARC/1.1"
    assert metadata.fields["warc-concurrent-to"] == conversion.fields["warc-record-id"]
    for record, kind in ((metadata, "metadata"), (conversion, "conversion")):
        assert record.fields["warc-type"] == kind
        assert record.fields["warc-refers-to"] == "<urn:test:a>"
        assert record.fields["warc-target-uri"] == "https://site.example/a"
        assert (
            record.fields["warc-source-payload-digest"]
            == original.fields["warc-payload-digest"]
        )
        assert warc.digest_matches(record.fields["warc-block-digest"], record.body)
    parsed_metadata = json.loads(metadata.body)
    assert list(map(tuple, parsed_metadata["warc"]["headers"])) == original.headers
    assert parsed_metadata["http"]["headers"][1:] == [
        ["X-Seen", "1"],
        ["X-Seen", "2 folded"],
    ]
    assert parsed_metadata["digests_match"] == {"block": True, "payload": True}
    assert parsed_metadata["page"] == {"title": "Café", "links": ["/a?x=1&y=2"]}


@pytest.mark.parametrize(
    "message",
    [
        build_http_response(
            "café".encode("latin-1"), "Content-Type: text/html; charset=ISO-8859-1"
        ),
        build_http_response(
            "café".encode("utf-16"), "Content-Type: text/html; charset=utf-8"
        ),
        build_http_response(
            "café".encode(), "Content-Type: text/html; charset=unheard-of"
        ),
        build_http_response(
            gzip.compress("café".encode(), mtime=0), "Content-Encoding: gzip"
        ),
        build_http_response(
            pa.compress("café".encode(), "brotli", asbytes=True), "Content-Encoding: br"
        ),
        build_http_response(
            pa.compress(gzip.compress("café".encode()), "zstd", asbytes=True),
            "Content-Encoding: gzip, ZSTD",
        ),
        build_http_response(
            b"3;x\r\ncaf\r\n2\r\n\xc3\xa9\r\n0\r\n\r\n", "Transfer-Encoding: chunked"
        ),
    ],
    ids=[
        "declared",
        "byte order mark",
        "unknown charset",
        "gzip",
        "brotli",
        "packed twice",
        "chunked",
    ],
)
def test_payload_encodings(message):
    assert decode_payload(warc.parse_message(message)) == "café"


def test_latin_1_charset_is_decoded_as_cp1252():
    message = build_http_response(
        "“5 €”".encode("cp1252"), "Content-Type: text/html; charset=latin1"
    )
    assert decode_payload(warc.parse_message(message)) == "“5 €”"


def test_handles_malformed_and_edge_case_records(spark):
    tampered = build_warc_record("tampered", b"one").replace(
        b"\r\n\r\none", b"\r\n\r\ntwo"
    )
    records = [
        None,
        b"",
        build_warc_record("cut", PAGE)[:-3],
        build_warc_record("", PAGE),
        build_warc_record("other", b"", kind="request"),
    ]
    records += [build_warc_record("image", b"\x89PNG", "Content-Type: image/png")]
    records += [
        build_warc_record("packed", b"not so", "Content-Encoding: br"),
        *2 * [build_warc_record("blank", b"")],
        tampered,
    ]
    actual = derive_records(table(spark, records)).collect()
    derived_types = ("metadata", "conversion")
    assert [(row.warc_type, row.problem) for row in actual] == [
        *2 * [(None, "no version line")],
        (None, "block cut short"),
        (None, "no record id"),
        ("metadata", None),
        ("metadata", "cannot undo content encoding br"),
        *[(kind, None) for kind in 2 * derived_types],
        *[
            (kind, "block digest differs; payload digest differs")
            for kind in derived_types
        ],
    ]
    assert actual[6:8] == actual[8:10]
    assert derive_records(table(spark, [])).collect() == []


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_write_read_round_trip_preserves_records(spark, tmp_path, compression):
    records = [
        build_warc_record("binary", bytes(range(256)) + b"\r\n\r\nWARC/1.1\r\n"),
        build_warc_record("long", b"x " * 3_000_000),
    ]
    warc.write_warc(
        table(spark, [*records, None, records[0]]).coalesce(1),
        str(tmp_path / "out"),
        compression,
    )
    result_df = warc.read_warc(spark, str(tmp_path / "out")).select(
        "position", "record"
    )
    assert to_multiset(result_df) == to_multiset(
        list(enumerate([*records, records[0]]))
    )


def test_truncated_archive_ends_with_null_record(spark, tmp_path):
    member = gzip.compress(build_warc_record("a", PAGE) + b"\r\n\r\n")
    (tmp_path / "crawl.warc.gz").write_bytes(member + member + member[:60])
    assert [row.record for row in warc.read_warc(spark, str(tmp_path)).collect()] == [
        *2 * [build_warc_record("a", PAGE)],
        None,
    ]

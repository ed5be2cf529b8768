import base64
import gzip
import hashlib
import io
import zlib
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpus import table
from tests.support.results import get_physical_plan, collect_rows
from tillhouse.llm.files import read_manifest
from tillhouse.llm.transactions import (
    assemble_transactions,
    get_metadata_field,
    with_original,
)
from tillhouse.llm.warc import (
    build_capture_records,
    parse_records,
    read_warc,
    write_warc,
)

CAPTURES_SCHEMA = (
    "capture_id long, url string, date string, request_head string, response_head string, payload binary, "
    "metadata map<string, string>"
)
RECORDS_SCHEMA = "record_id string, record_type string, concurrent_to array<string>, url string, date string"

# Synthetic archive that mimics the output of a third-party crawler.
THIRD_PARTY_WARC = (
    b"WARC/1.0\r\nwarc-type: request\r\nWARC-Record-ID:\r\n <q>\r\nWARC-Concurrent-To: <a>\r\n"
    b"WARC-Concurrent-To: <b>\r\nContent-Type: application/http; msgtype=request\r\nContent-Length: 9\r\n\r\n"
    b"GET /\n\nhi\r\n\r\n"
)


def round_trip_warc(spark, rows, target, **options):
    captures = table(spark, CAPTURES_SCHEMA, rows).withColumns(
        {name: lit(1) for name in ("sha1", "original", "record_id")}
    )
    write_warc(build_capture_records(captures, **options), target)
    return assemble_transactions(read_warc(read_manifest(spark, target)))


def test_captures_round_trip_and_duplicate_payloads_become_revisits(
    spark, target, never_broadcast
):
    payloads = [
        None,
        b"",
        b"ab",
        b"ab",
        THIRD_PARTY_WARC,
        bytes(range(256)) * 20_000,
        *[b"\r\n\r\ncommon"] * 30,
    ]
    fetched_at = "2026-01-01T00:00:00Z"
    rows = [
        (
            i,
            f"http://example.org/{i}",
            fetched_at,
            f"GET /{i}",
            "HTTP/1.1 200 OK",
            payload,
            {"n": str(i)},
        )
        for i, payload in enumerate(payloads)
    ]
    transactions = round_trip_warc(
        spark, [*rows, rows[4], (None, *rows[5][1:])], target, min_revisit_bytes=3
    )
    actual = with_original(
        transactions.withColumn("n", get_metadata_field("n").cast("int")),
        original=col("n"),
    ).collect()
    assert sorted(row.n for row in actual) == list(range(len(rows)))
    for row in actual:
        payload, is_revisit = payloads[row.n] or b"", 6 <= row.n < 35
        assert (row.url, [request.http_head for request in row.requests]) == (
            rows[row.n][1],
            [f"GET /{row.n}"],
        )
        assert (
            row.response.payload_digest
            == "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
        )
        expected = ("revisit", b"", 35) if is_revisit else ("response", payload, None)
        assert (
            row.response.record_type,
            row.response.payload,
            row.original,
        ) == expected
    first_member = zlib.decompressobj(wbits=31).decompress(
        next(Path(target).glob("*.warc.gz")).read_bytes()
    )
    assert [
        record["record_type"] for record in parse_records(io.BytesIO(first_member))
    ] == ["request"]


def test_null_fields_and_line_breaks_in_fields(spark, target):
    rows = [
        (1, None, None, None, None, None, None),
        (2, "http://é/\r\nWARC-Type: x", "", "", "", b"", {"k": "a\nb"}),
    ]
    result = round_trip_warc(spark, rows, target).select(
        "url", "date", "response.record_type", get_metadata_field("k")
    )
    assert collect_rows(result) == [
        ("about:blank", "1970-01-01T00:00:00Z", "revisit", None),
        ("http://é/%0D%0AWARC-Type: x", "", "response", "a b"),
    ]


def test_empty_input(spark, target):
    assert with_original(
        round_trip_warc(spark, [], target), original=col("url")
    ).isEmpty()


def test_records_are_not_broadcast_based_on_manifest_size(spark, target):
    write_warc(
        build_capture_records(table(spark, CAPTURES_SCHEMA, [(1, *[None] * 6)])), target
    )
    records = read_warc(read_manifest(spark, target))
    assert "Broadcast" not in get_physical_plan(records.join(records, "record_id"))


@pytest.mark.parametrize("packed", [bytes, gzip.compress])
def test_reads_third_party_archives(spark, tmp_path, packed):
    (path := tmp_path / "foreign.warc").write_bytes(packed(THIRD_PARTY_WARC))
    records = read_warc(table(spark, "path string", [(path.as_uri(),)]))
    (row,) = records.select(
        "record_id", "concurrent_to", "http_head", "payload"
    ).collect()
    assert tuple(row) == ("<q>", ["<a>", "<b>"], "GET /", b"hi")


@pytest.mark.parametrize(
    "damaged",
    [THIRD_PARTY_WARC[:-8], THIRD_PARTY_WARC[:30], b"junk\r\n" + THIRD_PARTY_WARC],
)
def test_corrupt_archive_raises_value_error(damaged):
    with pytest.raises(ValueError):
        list(parse_records(io.BytesIO(damaged)))


def collect_transactions(spark, rows, **options):
    records = table(
        spark, RECORDS_SCHEMA, [(*row, "u", "d") for row in rows]
    ).withColumn("id", lit("clash"))
    result = assemble_transactions(
        records.withColumn("capture_id", lit("clash")), **options
    )
    return collect_rows(
        result,
        "capture_id",
        "part",
        "response.record_id",
        "requests.record_id",
        "metadata.record_id",
    )


@pytest.mark.parametrize("is_large", [False, True])
def test_resolves_concurrent_to_links_in_both_directions_and_through_requests(
    spark, request, is_large
):
    if is_large:
        request.getfixturevalue("never_broadcast")
    rows = [
        ("r1", "response", None),
        ("q1", "request", ["r1"]),
        ("q1", "request", ["r1"]),
        ("m1", "metadata", ["q1", None]),
        ("m1b", "metadata", ["r2", "r1"]),
        ("r2", "revisit", ["q2", "m2"]),
        ("q2", "request", []),
        ("m2", "metadata", None),
        ("q3", "request", ["lost"]),
        ("m3", "metadata", ["lost"]),
        ("r4", "resource", None),
        ("info", "warcinfo", None),
        ("typeless", None, None),
    ]
    null_id_row, *actual = collect_transactions(
        spark, [*rows, (None, "metadata", None)]
    )
    assert null_id_row[1:] == (0, None, [], [None])
    assert actual == [
        ("q3", 0, None, ["q3"], ["m3"]),
        ("r1", 0, "r1", ["q1"], ["m1", "m1b"]),
        ("r2", 0, "r2", ["q2"], ["m2"]),
        ("r4", 0, "r4", [], []),
    ]


def test_oversized_capture_is_split_across_rows(spark, never_broadcast):
    rows = [
        ("r", "response", None),
        *((f"m{i}", "metadata", ["r"]) for i in range(500)),
    ]
    actual = collect_transactions(spark, rows, row_records=100)
    assert [row[1:3] for row in actual] == [
        (0, "r"),
        *((part, None) for part in range(1, 6)),
    ]
    assert (
        sum(len(row[4]) for row in actual) == 500
        and max(len(row[4]) for row in actual) < 120
    )


def test_deduplicates_records(spark):
    rows = [("r", "response", None), ("m", "metadata", ["r"])] * 200
    assert (
        collect_transactions(spark, rows, row_records=100)
        == collect_transactions(spark, rows)
        == [("r", 0, "r", [], ["m"])]
    )


def test_records_linked_directly_to_response_are_shuffled_once(spark, never_broadcast):
    records = table(
        spark,
        RECORDS_SCHEMA,
        [("r", "response", None, "u", "d"), ("q", "request", ["r"], "u", "d")],
    )
    assert get_physical_plan(assemble_transactions(records)).count("Exchange") == 1

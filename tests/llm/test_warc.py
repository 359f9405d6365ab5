"""Test WARC round trips and hand-built archives. All pages and corruption are synthetic."""

from __future__ import annotations

import base64
import gzip
import hashlib
from pathlib import Path

import pytest

from moodwire.llm import warc
from moodwire.llm.corpus import SCHEMAS
from moodwire.llm.warc_format import MalformedDataError, extract_http_payload
from tests.compare import assert_same_rows
from tests.llm.samples import LONG_TEXT, documents

HTTP_HEADERS = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"
CHUNKED_RESPONSE = (
    HTTP_HEADERS
    + b"4;note=x\r\nWiki\r\nA\r\n\r\npedia in\r\n0\r\nExpires: never\r\n\r\n"
)
PAYLOAD = b"Wiki\r\npedia in"
TEXT_WITH_WARC_DELIMITERS = (
    "é\0\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n0\r\n\r\n" * 100
)


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_warc_record(kind: str, block: bytes, **fields: object) -> bytes:
    lines = "".join(
        f"WARC-{name.replace('_', '-')}: {value}\r\n" for name, value in fields.items()
    )
    header = f"WARC/1.0\r\nWARC-Type:\r\n {kind}\r\n{lines}Content-Length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def segments(record_id: str, total_length: int = len(CHUNKED_RESPONSE)) -> list[bytes]:
    first, *middle, last = (
        CHUNKED_RESPONSE[offset : offset + 8]
        for offset in range(0, len(CHUNKED_RESPONSE), 8)
    )
    origin_field = {"Segment_Origin_ID": record_id}
    length_field = {"Segment_Total_Length": total_length}
    return [
        make_warc_record("response", first, Record_ID=record_id, Segment_Number=1),
        *(
            make_warc_record("continuation", b, Segment_Number=n, **origin_field)
            for n, b in enumerate(middle, 2)
        ),
        make_warc_record(
            "continuation",
            last,
            Segment_Number=len(middle) + 2,
            **origin_field,
            **length_field,
        ),
    ]


def test_round_trips_pages_segmented_across_files(spark, output):
    htmls = [
        None,
        "",
        TEXT_WITH_WARC_DELIMITERS,
        LONG_TEXT,
        TEXT_WITH_WARC_DELIMITERS,
        "<p>",
    ]
    rows = [
        (n, f"http://example.com/é {n}\r\n" if n else None, h)
        for n, h in enumerate(htmls)
    ]
    pages_df = documents(
        spark, [*rows, rows[2], rows[5], (None, None, "lost")], SCHEMAS["pages"]
    )
    warc.write_warc(
        pages_df, output, warc.WarcLayout(4000, chunk_bytes=777, records_per_file=100)
    )

    captures_df = warc.read_warc(spark, output)
    responses_df = captures_df.filter("record_type = 'response'")[
        "page_id", "payload"
    ].distinct()
    payloads = [(html or "").encode() for html in htmls]
    assert_same_rows(responses_df, [(n, payloads[n]) for n in (0, 2, 3, 5)])
    index_df = warc.resolve_revisits(captures_df)
    expected = [
        (n, len(p), digest(p), {1: 0, 4: 2}.get(n), None)
        for n, p in enumerate(payloads)
    ]
    columns = ["page_id", "payload_bytes", "payload_digest", "refers_to", "problem"]
    assert_same_rows(index_df[columns], expected)
    urls = dict(index_df["page_id", "url"].collect())
    assert (urls[0], urls[1]) == ("about:blank", "http://example.com/%C3%A9%201%0D%0A")

    files = list(Path(output).glob("part-*.warc.gz"))
    assert len(files) > 5
    assert all(
        gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\n") for file in files
    )


def test_small_payloads_are_not_deduplicated(spark, output):
    rows = [(n, None, html) for n, html in enumerate(["ab", "ab", "abc", "abc"])]
    pages_df = documents(spark, rows, SCHEMAS["pages"])
    warc.write_warc(pages_df, output, warc.WarcLayout(min_revisit_bytes=3))
    revisits_df = warc.read_warc(spark, output).filter("record_type = 'revisit'")
    assert_same_rows(revisits_df.select("page_id"), [(3,)])


def test_reassembles_third_party_archives_and_reports_corruption(spark, tmp_path):
    whole_segments = segments("whole")
    gap_segments = segments("gap")
    records = [
        *whole_segments[:3:-1],
        *(gap_segments[:2] + gap_segments[3:]),
        *segments("headless")[1:],
        *segments("endless")[:-1],
        *segments("short", total_length=len(CHUNKED_RESPONSE) + 1),
        make_warc_record("request", b"GET / HTTP/1.1\r\n\r\n"),
        make_warc_record(
            "response", b"HTTP/1.0 200 OK\r\n\r\n5\r\nplain", Record_ID="plain"
        ),
        make_warc_record(
            "response",
            CHUNKED_RESPONSE,
            Record_ID="altered",
            Payload_Digest=f"sha1:{digest(b'')}",
        ),
        make_warc_record(
            "revisit", HTTP_HEADERS, Record_ID="dangling", Refers_To="nowhere"
        ),
    ]
    (tmp_path / "a.warc").write_bytes(
        b"".join(records) + make_warc_record("response", CHUNKED_RESPONSE)[:-9]
    )
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(b"".join(whole_segments[:6])))
    (tmp_path / "c.warc.gz").write_bytes(
        gzip.compress(make_warc_record("response", CHUNKED_RESPONSE))[:30]
    )

    captures_df = warc.read_warc(spark, str(tmp_path))
    valid_df = captures_df.filter("payload is not null")[
        "record_id", "payload", "n_segments"
    ]
    assert_same_rows(
        valid_df, [("whole", PAYLOAD, len(whole_segments)), ("plain", b"5\r\nplain", 1)]
    )
    expected = [
        (record_id, "missing_segment") for record_id in ("gap", "headless", "endless")
    ]
    expected += [("short", "wrong_length"), ("altered", "wrong_digest")]
    expected += [
        ("dangling", "missing_original"),
        (None, "truncated"),
        (None, "bad_gzip"),
    ]
    corrupt_df = warc.resolve_revisits(captures_df).filter("problem is not null")
    assert_same_rows(corrupt_df["record_id", "problem"], expected)


@pytest.mark.parametrize(
    "body", [b"", b"4\r\nWik", b"4\r\nWiki\r\n", b"-1\r\n", b"3\r\nWiki\r\n0\r\n"]
)
def test_rejects_malformed_chunked_encoding(body):
    with pytest.raises(MalformedDataError, match="bad_chunks"):
        extract_http_payload(HTTP_HEADERS + body)


def test_handles_empty_input(spark, output):
    warc.write_warc(documents(spark, [], SCHEMAS["pages"]), output)
    assert warc.resolve_revisits(warc.read_warc(spark, output)).collect() == []

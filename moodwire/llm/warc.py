"""Write pages to WARC archives and read them back, reassembling segmented records."""

from __future__ import annotations

import base64
import hashlib
import re
import string
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from moodwire.llm import arrays
from moodwire.llm.corpus import drop_null_ids, null_to_empty
from moodwire.llm.warc_format import (
    BLANK_LINE,
    HTTP_HEAD,
    MalformedDataError,
    encode_gzip_record,
    extract_http_payload,
    build_http_response,
    read_records,
)
from moodwire.operators.joins import lookup_join
from moodwire.settings import MIB
from moodwire.storage.files import HadoopPath
from moodwire.storage.scratch import materialize

# WARC 1.1 profile URI for a revisit record whose payload is identical to an earlier record's.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
SUFFIX = ".warc.gz"
CAPTURES_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to_record": pa.string(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "n_segments": pa.int32(),
        "file": pa.string(),
        "problem": pa.string(),
    }
)
# Until a record is reassembled, its ``payload`` is one segment of its undecoded block.
SEGMENTS_SCHEMA = pa.schema(
    [
        *CAPTURES_SCHEMA,
        ("origin", pa.string()),
        ("number", pa.int64()),
        ("total_length", pa.int64()),
    ]
)


@dataclass(frozen=True)
class WarcLayout:
    """Options for writing WARC files.

    Blocks larger than ``segment_bytes`` are split into continuation records, so a file of
    ``records_per_file`` records has a bounded size regardless of page size. Duplicate payloads
    smaller than ``min_revisit_bytes`` are written in full rather than as revisit records.
    """

    segment_bytes: int = 16 * 1024
    chunk_bytes: int = 4 * 1024
    records_per_file: int = 2048
    min_revisit_bytes: int = 0
    gzip_level: int = 1

    def __post_init__(self) -> None:
        if not (0 < self.segment_bytes <= 8 * MIB and self.chunk_bytes > 0):
            raise ValueError(
                "segments and chunks are not empty, and segments at most 8 MiB"
            )


def write_warc(
    pages: DataFrame,
    output_dir: str,
    layout: WarcLayout = WarcLayout(),
    written_at: datetime | None = None,
) -> None:
    """Write ``page_id``, ``url`` and ``html`` to a new directory of ``.warc.gz`` files.

    Pages are deduplicated by payload: the page with the smallest id is written as a response, and
    the others as revisits that refer to it. The id is stored in the ``WARC-Page-ID`` field.

    Null HTML is written as an empty payload. A null URL becomes ``about:blank``, and characters not
    allowed in a URL are percent-encoded. Duplicate rows are written as identical records, and rows
    with a null id are dropped.
    """
    date = (
        (written_at or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = null_to_empty("html").cast("binary")
    keyed_pages = drop_null_ids(pages, "page_id").select(
        F.col("page_id").cast("long"),
        F.coalesce("url", F.lit("about:blank")).cast("binary").alias("url"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("key"),
    )
    originals = (
        keyed_pages.where(F.length("payload") >= layout.min_revisit_bytes)
        .groupBy("key")
        .agg(F.min("page_id").alias("original_id"), F.max("page_id").alias("last_id"))
        .where("original_id < last_id")
        .drop("last_id")
    )
    gzip_members = lookup_join(
        keyed_pages, materialize(originals, "originals"), ["key"], "left"
    ).mapInArrow(partial(_encode_pages, layout=layout, date=date), "member binary")
    # Spark's text sink writes bytes unchanged, works on any file system and uses the commit
    # protocol. A gzip member under 16 MiB ends in a zero byte, so strip that byte and let the
    # sink write it back as the line separator.
    lines = gzip_members.select(
        F.substr("member", F.lit(1), F.length("member") - 1).cast("string")
    )
    lines.write.option("maxRecordsPerFile", layout.records_per_file).text(
        output_dir, "none", "\0"
    )
    output_path = HadoopPath(pages.sparkSession, output_dir)
    for name in output_path.sizes():
        output_path.rename(name, name.removesuffix(".txt") + SUFFIX)


def read_warc(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read a directory of ``.warc`` and ``.warc.gz`` files into one row per response or revisit.

    A record's segments may be spread across files, out of order or duplicated. Only segments are
    shuffled: they are grouped by origin, sorted by number and validated against the total length.
    ``payload`` has its chunked transfer encoding removed, and ``payload_digest`` is its base32
    SHA-1. A revisit has no payload of its own; see :func:`resolve_revisits`.

    Malformed data does not fail the job. A corrupt record gets a ``problem`` and a null payload,
    and a file that cannot be read to the end adds one extra row of that form. Each task holds one
    whole file in memory at a time.
    """
    reader = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc{,.gz}")
    files = reader.load(input_dir).select("path", "content")
    segments = files.mapInArrow(_read_segments, from_arrow_schema(SEGMENTS_SCHEMA))
    sorted_segments = segments.repartition("origin").sortWithinPartitions(
        "origin", "number", "file"
    )
    output_schema = from_arrow_schema(CAPTURES_SCHEMA)
    unsegmented = files.mapInArrow(_read_unsegmented, output_schema)
    return unsegmented.union(
        sorted_segments.mapInArrow(_reassemble_segments, output_schema)
    )


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Build a deduplicated capture index, replacing each payload with its size, ``payload_bytes``.

    A revisit gets the size of the response it refers to, and that page's id as ``refers_to``.
    If no valid response matches its record id and digest, its ``problem`` is ``missing_original``.
    """
    with_sizes = captures.withColumn("payload_bytes", F.length("payload").cast("long"))
    index = materialize(with_sizes.drop("payload", "file").distinct(), "capture-index")
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    revisits = index.where(is_revisit)
    join_keys = ["refers_to_record", "payload_digest"]
    originals = (
        index.where("record_type = 'response' and problem is null")
        .groupBy(F.col("record_id").alias("refers_to_record"), "payload_digest")
        .agg(F.min("page_id").alias("refers_to"), F.min("payload_bytes").alias("n"))
        .join(revisits.select(*join_keys).distinct(), join_keys, "left_semi")
    )
    revisits = lookup_join(
        revisits, materialize(originals, "responses"), join_keys, "left"
    )
    problem = F.coalesce("problem", F.when(F.col("n").isNull(), "missing_original"))
    revisits = revisits.withColumns(
        {"payload_bytes": F.col("n"), "problem": problem}
    ).drop("n")
    return index.where(~is_revisit).unionByName(revisits, allowMissingColumns=True)


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(page_id: int, payload_hash: str, segment_number: int = 1) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}/{payload_hash}/{segment_number}').urn}>"


def _encode_pages(
    batches: Iterator[pa.RecordBatch], layout: WarcLayout, date: str
) -> Iterator[pa.RecordBatch]:
    gzip_members = (
        {"member": encode_gzip_record(fields, block, layout.gzip_level)}
        for page in arrays.iter_rows(batches)
        for fields, block in _build_page_records(page, layout, date)
    )
    return arrays.to_record_batches(gzip_members, pa.schema({"member": pa.binary()}))


def _build_page_records(
    page: dict, layout: WarcLayout, date: str
) -> Iterator[tuple[dict, bytes]]:
    origin_id = _record_id(page["page_id"], page["key"])
    common_fields = {
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"], safe=string.punctuation),
    }
    fields = {"WARC-Type": "response", "WARC-Record-ID": origin_id, **common_fields}
    fields |= {
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{_digest(page['payload'])}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page["original_id"] not in (None, page["page_id"]):
        fields |= {"WARC-Type": "revisit", "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE}
        fields["WARC-Refers-To"] = _record_id(page["original_id"], page["key"])
        yield fields, HTTP_HEAD + BLANK_LINE
        return

    block = build_http_response(page["payload"], layout.chunk_bytes)
    segment_size = layout.segment_bytes
    yield fields | (
        {"WARC-Segment-Number": 1} if len(block) > segment_size else {}
    ), block[:segment_size]
    for segment_number, offset in enumerate(
        range(segment_size, len(block), segment_size), start=2
    ):
        record_id = _record_id(page["page_id"], page["key"], segment_number)
        fields = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": record_id,
            **common_fields,
        }
        fields |= {
            "WARC-Segment-Origin-ID": origin_id,
            "WARC-Segment-Number": segment_number,
        }
        if offset + segment_size >= len(block):
            fields["WARC-Segment-Total-Length"] = len(block)
        yield fields, block[offset : offset + segment_size]


def _iter_records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield each file's response, revisit and continuation records as ``SEGMENTS_SCHEMA`` rows."""
    for path, content in (row for batch in batches for row in zip(*batch.columns)):
        file_path = path.as_py()
        try:
            for fields, block in read_records(content.as_py()):
                if fields.get("warc-type") in ("response", "revisit", "continuation"):
                    yield _parse_header_fields(fields) | {
                        "payload": block,
                        "file": file_path,
                    }
        except MalformedDataError as error:
            yield {"file": file_path, "problem": str(error)}


def _parse_header_fields(fields: dict[str, str]) -> dict:
    def parse_int64(name: str) -> int | None:
        value = (
            int(fields[name])
            if re.fullmatch(r"-?\d{1,19}", fields.get(name, ""))
            else 2**63
        )
        return value if -(2**63) <= value < 2**63 else None

    algorithm, _, digest = fields.get("warc-payload-digest", "").upper().partition(":")
    is_segment = (
        "warc-segment-number" in fields or fields["warc-type"] == "continuation"
    )
    record_id = fields.get("warc-record-id")
    return {
        "page_id": parse_int64("warc-page-id"),
        "url": fields.get("warc-target-uri"),
        "record_type": fields["warc-type"],
        "record_id": record_id,
        "refers_to_record": fields.get("warc-refers-to"),
        "payload_digest": digest if algorithm == "SHA1" and len(digest) == 32 else None,
        "origin": (
            fields.get("warc-segment-origin-id", record_id) if is_segment else None
        ),
        "number": parse_int64("warc-segment-number"),
        "total_length": parse_int64("warc-segment-total-length"),
    }


def _read_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return arrays.to_record_batches(
        (r for r in _iter_records(batches) if r.get("origin")), SEGMENTS_SCHEMA
    )


def _read_unsegmented(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    records = (record for record in _iter_records(batches) if not record.get("origin"))
    return arrays.to_record_batches(
        (_decode_record(r | {"n_segments": 1}) for r in records), CAPTURES_SCHEMA
    )


def _reassemble_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    records = (
        _joined(segments) for _, segments in arrays.iter_row_groups(batches, "origin")
    )
    return arrays.to_record_batches(map(_decode_record, records), CAPTURES_SCHEMA)


def _joined(segments: Iterable[dict]) -> dict:
    """Deduplicate segments and concatenate them into one record. They must be sorted by number."""
    segments = list({segment["number"]: segment for segment in segments}.values())
    block = b"".join(segment["payload"] for segment in segments)
    record = segments[0] | {"payload": block, "n_segments": len(segments)}
    segment_numbers = [s["number"] for s in segments]
    total_length = segments[-1]["total_length"]
    if segment_numbers != list(range(1, len(segments) + 1)) or total_length is None:
        return record | {"record_id": record["origin"], "problem": "missing_segment"}
    return (
        record if total_length == len(block) else record | {"problem": "wrong_length"}
    )


def _decode_record(record: dict) -> dict:
    """Replace a record's block with its verified payload, or None for a revisit or corrupt record."""
    if record.get("problem") or record["record_type"] == "revisit":
        return record | {"payload": None}
    try:
        payload = extract_http_payload(record["payload"])
    except MalformedDataError as error:
        return record | {"payload": None, "problem": str(error)}
    digest = _digest(payload)
    if record["payload_digest"] not in (None, digest):
        return record | {"payload": None, "problem": "wrong_digest"}
    return record | {"payload": payload, "payload_digest": digest}

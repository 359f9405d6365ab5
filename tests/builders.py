"""Builders for small input tables. All posts, people, companies and links in tests are fictional."""

from __future__ import annotations

import json
import os
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from moodwire.sources.tables import SCHEMAS

MONDAY = datetime(2015, 6, 1, tzinfo=timezone.utc)
SCORES = {"good": 3, "love": 3, "gain": 2, "meh": 0, "bad": -3, "loss": -2}
MISSING = object()


def at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from ``MONDAY`` (midnight UTC)."""
    return MONDAY + timedelta(**offset)


def make_df(spark: SparkSession, schema: str, rows: list) -> DataFrame:
    """Create a DataFrame from dicts or tuples, given a DDL schema or a standard table name."""
    return spark.createDataFrame(make_arrow_table(schema, rows))


def make_arrow_table(schema: str, rows: list) -> pa.Table:
    """Create an Arrow table from the same schema and row formats as :func:`make_df`."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def write_landing_file(directory: Path, table: str, rows: list) -> None:
    """Add a Parquet file to a landing directory, with a later mtime than all existing files."""
    directory.mkdir(parents=True, exist_ok=True)
    file_index = len(list(directory.iterdir()))
    temp_path = directory / "_draft"
    pq.write_table(make_arrow_table(table, rows), temp_path)
    os.utime(temp_path, (file_index, file_index))
    temp_path.rename(directory / f"part-{file_index}.parquet")


def write_tables(directory: Path, **tables: list) -> str:
    """Write standard tables to a directory as Parquet and return its path."""
    directory.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), directory / f"{name}.parquet")
    return str(directory)


def entries(*extra_entries: tuple[str, int]) -> list[tuple]:
    """Return the rows of the test lexicon, followed by any extra entries."""
    return [
        (i, *entry)
        for i, entry in enumerate([*SCORES.items(), *extra_entries], start=1)
    ]


def place(full_name: str | None = "Austin, TX", **overrides: str | None) -> dict:
    """Build a place struct, which defaults to a city."""
    fields = {"place_type": "city", "name": "Austin", "full_name": full_name}
    return {**fields, "country_code": "US", "country": "United States", **overrides}


def status(
    status_id: int,
    text: str | None = "good gain",
    timestamp: datetime = MONDAY,
    lang: str | None = "es",
    followers: int | None = 10,
    tags: list[str | None] | None = None,
    **overrides: object,
) -> dict:
    """Build a status row, which defaults to a clean post received at its creation time."""
    return {
        "status_id": status_id,
        "received_at": timestamp,
        "created_at": timestamp,
        "author_id": 1,
        "text": text,
        "retweet_count": 2,
        "author": {"followers_count": followers, "lang": lang},
        "place": place(),
        "entities": (
            None if tags is None else {"hashtags": [{"text": tag} for tag in tags]}
        ),
        **overrides,
    }


def payload(**overrides: object) -> str:
    """Build a raw status line that passes strict validation by default. MISSING omits a field."""
    defaults = {
        "id": 1,
        "id_str": "1",
        "text": "good gain",
        "retweeted": False,
        "retweet_count": 2,
        "user": {"followers_count": 10, "lang": "es"},
        "place": place(),
        "entities": {
            "hashtags": [{"text": "a"}, {"text": "A"}, {"text": "a"}, {"text": ""}]
        },
    }
    return _to_json(defaults | overrides)


def message(**overrides: object) -> str:
    """Build a JSON post message that matches the schema by default. MISSING omits a field."""
    defaults = {
        "id": "1",
        "text": "good gain",
        "retweet_count": 2,
        "followerCount": 10,
        "lang": "es",
        "hashtags": [],
        "retweet": False,
        "countryCode": "United States",
        "stateCode": "TX",
        "city": "Austin",
    }
    return _to_json(defaults | overrides)


def rss(*items: str) -> str:
    """Build an RSS 2.0 feed with the given item contents."""
    body = "".join(f"<item>{item}</item>" for item in items)
    return f"<rss><channel><title>love</title><description>love</description>{body}</channel></rss>"


def rss_with_descriptions(*descriptions: str) -> str:
    """Build an RSS 2.0 feed whose items contain only the given descriptions."""
    return rss(*(f"<description>{text}</description>" for text in descriptions))


def _to_json(fields: dict) -> str:
    return json.dumps(
        {name: value for name, value in fields.items() if value is not MISSING}
    )

"""Readers for the standard input tables. Schemas are always explicit, never inferred."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from moodwire.settings import MAX_BATCH_BYTES
from moodwire.storage.files import HadoopPath

SCHEMAS = {
    "statuses": """
        status_id bigint, received_at timestamp, created_at timestamp, author_id bigint,
        text string, retweet_count bigint, retweeted_status_id bigint, retweeted_author_id bigint,
        reply_to_status_id bigint, author struct<followers_count: bigint, lang: string>,
        place struct<place_type: string, name: string, full_name: string, country_code: string,
                     country: string>,
        entities struct<hashtags: array<struct<text: string>>>""",
    "status_payloads": "line_id bigint, received_at timestamp, payload string",
    "post_messages": "message_id bigint, sent_at timestamp, msg_key string, msg_value string",
    "labeled_posts": "post_id bigint, text string, polarity string, fold int",
    "feed_fetches": "feed_id bigint, company string, fetched_at timestamp, body string",
    "news_items": """
        news_id string, company string, fetched_at timestamp, title string, link string,
        description string""",
    "search_responses": "response_id bigint, search_term string, fetched_at timestamp, body string",
    "lexicon": "line_no bigint, word string, score int",
    "lexicon_files": "file_name string, file_text string",
    "lexicon_uploads": "upload_id bigint, uploaded_at timestamp, file_name string",
    "companies": "company string, company_name string, keyword string, sector string",
}
# By default Spark skips files over a week older than the newest, which could drop backfilled files.
MAX_FILE_AGE = "3650000d"


def read_table(spark: SparkSession, table: str, path: str) -> DataFrame:
    """Read a Parquet file or directory using the schema of a standard table."""
    return spark.read.schema(SCHEMAS[table]).parquet(path)


def read_table_stream(spark: SparkSession, table: str, path: str) -> DataFrame:
    """Stream a standard table from the Parquet files that land in a directory."""
    reader = create_stream_reader(spark).schema(SCHEMAS[table])
    if path.endswith(".parquet") and not HadoopPath(spark, path).exists():
        # File streams accept only directories and globs, so match a single file with a glob.
        path = path.removesuffix("t") + "[t]"
    return reader.parquet(path)


def create_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a stream reader that processes files of any age in size-limited micro-batches."""
    max_bytes = MAX_BATCH_BYTES.of(spark)
    return spark.readStream.options(
        maxBytesPerTrigger=max_bytes, maxFileAge=MAX_FILE_AGE
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, which avoids starting a Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


@dataclass(frozen=True)
class Tables:
    """A directory that stores each standard table as a ``<name>.parquet`` file or subdirectory."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{table}.parquet"

    def __getitem__(self, table: str) -> DataFrame:
        return read_table(self.spark, table, self.path(table))

    def follow(self, table: str) -> DataFrame:
        """Read a table as a streaming DataFrame."""
        return read_table_stream(self.spark, table, self.path(table))

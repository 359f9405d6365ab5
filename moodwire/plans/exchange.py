"""JSON import and export jobs for posts and news."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire.operators.posts import POST_FIELDS, clean_posts
from moodwire.sources.messages import (
    NEWS_JSON_FIELDS,
    decode,
    decode_posts,
    encode,
    encode_posts,
)
from moodwire.sources.payloads import validate_posts
from moodwire.sources.tables import Tables
from moodwire.storage.outputs import (
    IngestResult,
    overwrite_table,
    write_validated_table,
)
from moodwire.storage.scratch import new_scratch_dir


def import_post_archive(
    lines: DataFrame, output: str, fail_on_malformed: bool = False
) -> IngestResult:
    """Write the raw lines that pass strict validation to ``posts`` and quarantine the rest."""
    validated = validate_posts(lines, fail_on_malformed)
    return write_validated_table(
        validated, output, "posts", ["line_id", *POST_FIELDS], lines.columns
    )


def count_validation_outcomes(lines: DataFrame) -> DataFrame:
    """Return the line count and first line id per validation outcome (reject reason or ``ok``)."""
    return (
        validate_posts(lines)
        .groupBy(F.coalesce("reason", F.lit("ok")).alias("outcome"))
        .agg(F.count("*").alias("n_lines"), F.min("line_id").alias("first_line_id"))
    )


def export_post_messages(statuses: DataFrame, output: str) -> DataFrame:
    """Write the cleaned posts to ``messages`` as JSON keyed by post id."""
    return overwrite_table(encode_posts(clean_posts(statuses)), output, "messages")


def import_post_messages(messages: DataFrame, output: str) -> IngestResult:
    """Write the messages that match the post schema to ``posts`` and quarantine the rest."""
    output_columns = ["message_id", *POST_FIELDS]
    return write_validated_table(
        decode_posts(messages), output, "posts", output_columns, messages.columns
    )


def export_news(news: DataFrame, output: str) -> str:
    """Write all news records as JSON Lines and return the output directory."""
    export_dir = f"{output}/news_json"
    lines = news.withColumnRenamed("news_id", "id").select(encode(NEWS_JSON_FIELDS))
    lines.write.mode("overwrite").text(export_dir)
    return export_dir


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON Lines files as raw text so that field types can be validated strictly."""
    return spark.read.schema("line string").text(path)


def import_news(lines: DataFrame, output: str) -> IngestResult:
    """Write the JSON lines that have all four string fields to ``news`` and quarantine the rest."""
    output_columns = [field.column for field in NEWS_JSON_FIELDS]
    return write_validated_table(
        decode(lines, "line", NEWS_JSON_FIELDS),
        output,
        "news",
        output_columns,
        ["line"],
    )


def post_archive_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw post archive and return the valid posts, flattened."""
    lines = Tables(spark, data_dir)["status_payloads"]
    return import_post_archive(lines, new_scratch_dir(spark, "post-archive")).table


def payload_reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw line counts by validation outcome, to help detect upstream schema drift."""
    return count_validation_outcomes(Tables(spark, data_dir)["status_payloads"])


def post_message_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the cleaned posts as keyed JSON messages."""
    statuses = Tables(spark, data_dir)["statuses"]
    return export_post_messages(statuses, new_scratch_dir(spark, "message-export"))


def post_message_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import messages from another collector as flattened posts."""
    messages = Tables(spark, data_dir)["post_messages"]
    return import_post_messages(
        messages, new_scratch_dir(spark, "message-import")
    ).table


def news_json_exchange(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the news records through a JSON Lines export and import."""
    output = new_scratch_dir(spark, "news-exchange")
    export_dir = export_news(Tables(spark, data_dir)["news_items"], output)
    return import_news(read_json_lines(spark, export_dir), output).table

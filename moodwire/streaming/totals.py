"""Streaming sentiment totals. Posts are not deduplicated, so every delivery adds its score."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodwire.functions.measures import total
from moodwire.functions.times import shift_time, utc_day
from moodwire.operators.columns import get_column_bounds
from moodwire.operators.emotion import merge_summaries, aggregate_emotion, with_means
from moodwire.operators.posts import EXCLUDED_LANG, is_clean
from moodwire.operators.scoring import Lexicon, has_hit
from moodwire.operators.timeline import with_running_totals
from moodwire.sources.messages import decode_posts
from moodwire.sources.payloads import parse_statuses
from moodwire.sources.tables import Tables
from moodwire.storage.keyed_table import KeyedTable, TableSpec
from moodwire.storage.scratch import cached, new_scratch_dir
from moodwire.storage.spans import LoadRange
from moodwire.streaming.batches import (
    StreamingQueryGroup,
    batch_start,
    read_stream_output,
    start_batch_loads,
    start_overwrite_stream,
    with_quarantine,
)

BATCH_LOG = TableSpec(
    "batch_log",
    """batch_start timestamp, n_received bigint, n_scored bigint, batch_sentiment bigint,
    running_total bigint""",
    ("batch_start",),
)
# Lookback intervals to search for the previous log entry before falling back to a full scan.
LOOKBACK_INTERVALS = (timedelta(hours=1), timedelta(days=30))


def start_total(
    statuses: DataFrame,
    lexicon: Lexicon,
    output: str,
    exclude_lang: str | None = EXCLUDED_LANG,
    live: bool = False,
) -> StreamingQuery:
    """Start a stream that overwrites ``total`` with post counts and sentiment after each batch."""
    totals = lexicon.score(statuses.filter(is_clean(exclude_lang)).select("text")).agg(
        F.count("*").alias("n_posts"),
        F.count_if(has_hit()).alias("n_scored"),
        total("sentiment").alias("total_sentiment"),
    )
    return start_overwrite_stream(totals, output, "total", live)


def read_total(spark: SparkSession, output: str) -> DataFrame:
    """Read the single-row ``total`` output, which is all zeros before the first batch."""
    schema = "n_posts bigint, n_scored bigint, total_sentiment bigint"
    return merge_summaries(read_stream_output(spark, output, "total", schema), [])


def start_batch_log(
    statuses: DataFrame,
    lexicon: Lexicon,
    output: str,
    exclude_lang: str | None = EXCLUDED_LANG,
    live: bool = False,
) -> StreamingQuery:
    """Maintain ``batch_log`` with the sentiment and running total per ten-second arrival batch."""
    table = BATCH_LOG.open(statuses.sparkSession, output)

    def process_batch(batch_df: DataFrame, load_range: LoadRange) -> None:
        update_batch_log(
            table, load_range, lexicon.score(batch_df), F.count("*").alias("n_received")
        )

    text = F.when(is_clean(exclude_lang), F.col("text")).alias("text")
    return start_batch_loads(
        statuses.select(batch_start(), text), process_batch, [table], output, live
    )


def update_batch_log(
    table: KeyedTable, load_range: LoadRange, scored_df: DataFrame, *count_exprs: Column
) -> DataFrame:
    """Merge scored rows into a batch log and return its rows from the earliest affected batch on.

    Running totals resume from the stored total just before that batch, so in-order input only
    reads and rewrites the tail of the log.
    """
    batch_totals = scored_df.groupBy("batch_start").agg(
        *count_exprs,
        F.count_if(has_hit()).alias("n_scored"),
        F.sum("sentiment").alias("batch_sentiment"),
    )
    with cached(batch_totals):
        min_batch_start, _ = get_column_bounds(batch_totals, "batch_start")
        is_affected = F.col("batch_start") >= min_batch_start
        log_df = table.read()
        previous_total = (
            _get_running_total_before(log_df, min_batch_start)
            if table.loaded_until()
            else 0
        )
        tail_df = (
            log_df.filter(is_affected).drop("running_total").unionByName(batch_totals)
        )
        sum_columns = {"running_total": "batch_sentiment"}
        tail_df = with_running_totals(
            merge_summaries(tail_df, table.keys), [], "batch_start", sum_columns
        )
        tail_df = tail_df.withColumn(
            "running_total", F.col("running_total") + previous_total
        )
        table.replace_where(load_range, is_affected, tail_df)
    return table.read().filter(is_affected)


def _get_running_total_before(log_df: DataFrame, cutoff: Column) -> int:
    earlier_df = log_df.filter(F.col("batch_start") < cutoff)
    lookback_dfs = [
        earlier_df.filter(F.col("batch_start") >= shift_time(cutoff, -interval))
        for interval in LOOKBACK_INTERVALS
    ]
    latest_total = F.max_by("running_total", "batch_start")
    candidates = (df.agg(latest_total).first()[0] for df in [*lookback_dfs, earlier_df])
    return next((value for value in candidates if value is not None), 0)


def start_daily_totals(
    lines: DataFrame,
    lexicon: Lexicon,
    output: str,
    exclude_lang: str | None = EXCLUDED_LANG,
    live: bool = False,
) -> StreamingQueryGroup:
    """Maintain ``daily_totals`` from raw JSON lines, routing non-status lines to ``quarantine``."""
    parsed_df = parse_statuses(lines)
    is_status = F.col("is_status")
    text = F.when(is_status & is_clean(exclude_lang), F.col("text")).alias("text")
    daily_df = (
        lexicon.score(parsed_df.select("received_at", is_status, text))
        .groupBy(utc_day("received_at").alias("arrival_day"))
        .agg(
            F.count("*").alias("n_lines"),
            F.count_if(is_status).alias("n_statuses"),
            F.count("text").alias("n_posts"),
            total("sentiment").alias("total_sentiment"),
        )
    )
    query = start_overwrite_stream(daily_df, output, "daily_totals", live)
    return with_quarantine(
        query, parsed_df.filter(~is_status).select(*lines.columns), output, live
    )


def read_daily_totals(spark: SparkSession, output: str) -> DataFrame:
    """Read the published totals per arrival day."""
    metrics_ddl = (
        "n_lines bigint, n_statuses bigint, n_posts bigint, total_sentiment bigint"
    )
    return read_stream_output(
        spark, output, "daily_totals", f"arrival_day date, {metrics_ddl}"
    )


def start_state_emotion(
    messages: DataFrame, lexicon: Lexicon, output: str, live: bool = False
) -> StreamingQueryGroup:
    """Maintain ``state_emotion`` from post messages, routing invalid messages to ``quarantine``."""
    decoded_df = decode_posts(messages)
    is_valid = F.col("reason").isNull()
    keys = ["country_code", "state_code"]
    scored_df = lexicon.score(
        decoded_df.filter(is_valid & ~F.col("retweet")).select(*keys, "text")
    )
    query = start_overwrite_stream(
        with_means(aggregate_emotion(scored_df, keys)), output, "state_emotion", live
    )
    invalid_df = decoded_df.filter(~is_valid).select(*messages.columns, "reason")
    return with_quarantine(query, invalid_df, output, live)


def read_state_emotion(spark: SparkSession, output: str) -> DataFrame:
    """Read the published emotion summary per country and state."""
    schema = """country_code string, state_code string, n_posts bigint, sentiment bigint,
        passion bigint, mean_sentiment double, mean_passion double"""
    return read_stream_output(spark, output, "state_emotion", schema)


def post_stream_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the status stream to completion and return its total sentiment."""
    tables = Tables(spark, data_dir)
    output = new_scratch_dir(spark, "stream-total")
    lexicon = Lexicon.summed(tables["lexicon"])
    start_total(tables.follow("statuses"), lexicon, output).awaitTermination()
    return read_total(spark, output)


def stream_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts, sentiment and running total per arrival batch."""
    tables = Tables(spark, data_dir)
    output = new_scratch_dir(spark, "batch-log")
    lexicon = Lexicon.summed(tables["lexicon"])
    start_batch_log(tables.follow("statuses"), lexicon, output).awaitTermination()
    return BATCH_LOG.read(spark, output)


def landed_stream_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts and sentiment totals for the raw stream, tolerating malformed lines."""
    tables = Tables(spark, data_dir)
    output = new_scratch_dir(spark, "daily-totals")
    lexicon = Lexicon.summed(tables["lexicon"])
    start_daily_totals(
        tables.follow("status_payloads"), lexicon, output
    ).awaitTermination()
    return read_daily_totals(spark, output)


def stream_message_emotion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running emotion summary of post messages per country and state."""
    tables = Tables(spark, data_dir)
    output = new_scratch_dir(spark, "state-emotion")
    lexicon = Lexicon.last_wins(tables["lexicon"])
    start_state_emotion(
        tables.follow("post_messages"), lexicon, output
    ).awaitTermination()
    return read_state_emotion(spark, output)

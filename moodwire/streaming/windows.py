"""Event-time window aggregations over streamed posts. Late posts still update their window."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodwire.functions.times import HOUR, floor_time, shift_time
from moodwire.operators.columns import get_column_bounds, with_column_computed_once
from moodwire.operators.emotion import MEASURES, merge_summaries, aggregate_emotion
from moodwire.operators.joins import lookup_join
from moodwire.operators.posts import author_lang, hashtags, originals
from moodwire.operators.scoring import Lexicon
from moodwire.operators.timeline import merge_sessions
from moodwire.sources.tables import Tables
from moodwire.storage.keyed_table import TableSpec
from moodwire.storage.scratch import cached, checkpoint, new_scratch_dir
from moodwire.storage.spans import LoadRange
from moodwire.streaming.batches import (
    upsert_sums,
    write_batch_partition,
    start_batch_loads,
)

ALLOWED_LATENESS = HOUR
WINDOW_LENGTH = HOUR
WINDOW_SLIDE = timedelta(minutes=15)
SESSION_GAP = timedelta(minutes=30)

HOURLY_EMOTION = TableSpec(
    "hourly_emotion",
    """hour_start timestamp, lang string, n_posts bigint, n_late bigint, sentiment bigint,
    passion bigint, mean_sentiment double""",
    ("hour_start", "lang"),
)
HASHTAG_WINDOWS = TableSpec(
    "hashtag_windows",
    "window_start timestamp, hashtag string, n_posts bigint, sentiment bigint, passion bigint",
    ("window_start", "hashtag"),
)
AUTHOR_SESSIONS = TableSpec(
    "author_sessions",
    """author_id bigint, first_at timestamp, last_at timestamp, n_posts bigint, sentiment bigint,
    passion bigint""",
    ("last_at",),
    unique=False,
)


def start_hourly_emotion(
    statuses: DataFrame, lexicon: Lexicon, output: str, live: bool = False
) -> StreamingQuery:
    """Maintain ``hourly_emotion`` per language. Posts over an hour late go to ``late_posts``."""
    table = HOURLY_EMOTION.open(statuses.sparkSession, output)
    is_late = F.col("received_at") > shift_time("created_at", ALLOWED_LATENESS)

    def with_mean_sentiment(hourly_df: DataFrame) -> DataFrame:
        return hourly_df.withColumn(
            "mean_sentiment", F.try_divide("sentiment", "n_posts")
        )

    def process_batch(batch_df: DataFrame, load_range: LoadRange) -> None:
        with cached(batch_df):
            write_batch_partition(
                batch_df.filter(is_late), output, "late_posts", load_range
            )
            hourly_df = (
                lexicon.score(batch_df, F.when(~is_late, F.col("text")))
                .groupBy(floor_time("created_at", HOUR).alias("hour_start"), "lang")
                .agg(
                    F.count_if(~is_late).alias("n_posts"),
                    F.count_if(is_late).alias("n_late"),
                    F.sum("sentiment").alias("sentiment"),
                    F.sum("passion").alias("passion"),
                )
            )
            upsert_sums(table, load_range, hourly_df, with_mean_sentiment)

    columns = ["status_id", "received_at", "created_at", author_lang(), "text"]
    return start_batch_loads(
        originals(statuses).select(*columns), process_batch, [table], output, live
    )


def start_hashtag_windows(
    statuses: DataFrame, lexicon: Lexicon, output: str, live: bool = False
) -> StreamingQuery:
    """Maintain ``hashtag_windows``: emotion per tag in one-hour windows sliding every 15 minutes.

    Posts are pre-aggregated into 15-minute buckets, so only the partial sums are exploded into
    the overlapping windows.
    """
    table = HASHTAG_WINDOWS.open(statuses.sparkSession, output)
    n_windows = WINDOW_LENGTH // WINDOW_SLIDE
    window_starts = F.array(
        *(shift_time("quarter", -WINDOW_SLIDE, n) for n in range(n_windows))
    )

    def process_batch(batch_df: DataFrame, load_range: LoadRange) -> None:
        hashtags_df = lexicon.score(batch_df).withColumn(
            "hashtag", F.explode("hashtags")
        )
        windows_df = aggregate_emotion(hashtags_df, ["quarter", "hashtag"]).select(
            F.explode(window_starts).alias("window_start"), "hashtag", *MEASURES
        )
        upsert_sums(table, load_range, merge_summaries(windows_df, table.keys))

    tagged_df = with_column_computed_once(
        originals(statuses), "hashtags", hashtags()
    ).filter("size(hashtags) > 0")
    quarter_hour = floor_time("created_at", WINDOW_SLIDE).alias("quarter")
    return start_batch_loads(
        tagged_df.select(quarter_hour, "hashtags", "text"),
        process_batch,
        [table],
        output,
        live,
    )


def start_author_sessions(
    statuses: DataFrame, lexicon: Lexicon, output: str, live: bool = False
) -> StreamingQuery:
    """Maintain ``author_sessions`` by sessionizing each author's posts with a 30-minute gap.

    Sessions are never finalized, so a late post can extend one session or merge two.
    """
    table = AUTHOR_SESSIONS.open(statuses.sparkSession, output)

    def merge_author_sessions(partial_sessions: DataFrame) -> DataFrame:
        return merge_sessions(partial_sessions, "author_id", SESSION_GAP)

    def process_batch(batch_df: DataFrame, load_range: LoadRange) -> None:
        # Pre-aggregate: an author's posts in one gap-sized time bucket always share a session.
        partial_sessions = aggregate_emotion(
            lexicon.score(batch_df),
            ["author_id", floor_time("created_at", SESSION_GAP).alias("slot")],
            F.min("created_at").alias("first_at"),
            F.max("created_at").alias("last_at"),
        )
        sessions = merge_author_sessions(partial_sessions.drop("slot"))

        def find_merge_candidates(existing_df: DataFrame) -> DataFrame:
            cutoff = shift_time(F.min("first_at"), -SESSION_GAP).alias("since")
            author_cutoffs = checkpoint(sessions.groupBy("author_id").agg(cutoff))
            recent_df = existing_df.filter(
                F.col("last_at") >= get_column_bounds(author_cutoffs, "since")[0]
            )
            return lookup_join(recent_df, author_cutoffs, ["author_id"]).filter(
                "last_at >= since"
            )

        table.merge(load_range, sessions, merge_author_sessions, find_merge_candidates)

    posts_df = originals(statuses).select("author_id", "created_at", "text")
    return start_batch_loads(posts_df, process_batch, [table], output, live)


def stream_hourly_emotion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly emotion per language, counting posts over an hour late separately."""
    tables = Tables(spark, data_dir)
    output = new_scratch_dir(spark, "hourly-emotion")
    lexicon = Lexicon.last_wins(tables["lexicon"])
    start_hourly_emotion(tables.follow("statuses"), lexicon, output).awaitTermination()
    return HOURLY_EMOTION.read(spark, output)


def stream_sliding_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hashtag's post count and emotion in sliding one-hour windows."""
    tables = Tables(spark, data_dir)
    output = new_scratch_dir(spark, "hashtag-windows")
    lexicon = Lexicon.last_wins(tables["lexicon"])
    start_hashtag_windows(tables.follow("statuses"), lexicon, output).awaitTermination()
    return HASHTAG_WINDOWS.read(spark, output)


def stream_author_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's sessions with their emotion totals."""
    tables = Tables(spark, data_dir)
    output = new_scratch_dir(spark, "author-sessions")
    lexicon = Lexicon.last_wins(tables["lexicon"])
    start_author_sessions(tables.follow("statuses"), lexicon, output).awaitTermination()
    return AUTHOR_SESSIONS.read(spark, output)

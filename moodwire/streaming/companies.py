"""Company streaming jobs: alerts, news sentiment, and posts joined to the latest prior news."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodwire.functions.text import fingerprint
from moodwire.functions.times import HOUR, floor_time, shift_time, utc_day
from moodwire.operators.columns import get_column_bounds
from moodwire.operators.emotion import merge_summaries
from moodwire.operators.joins import lookup_join
from moodwire.operators.mentions import WatchList
from moodwire.operators.posts import is_original, originals
from moodwire.operators.scoring import Lexicon, has_hit
from moodwire.operators.timeline import as_of_join
from moodwire.sources.feeds import (
    extract_news_records,
    parse_feeds,
    filter_unreadable_feeds,
)
from moodwire.sources.tables import Tables
from moodwire.storage.keyed_table import TableSpec
from moodwire.storage.scratch import cached, checkpoint, new_scratch_dir
from moodwire.storage.spans import LoadRange
from moodwire.streaming.batches import (
    StreamingQueryGroup,
    upsert_sums,
    start_batch_loads,
    with_quarantine,
)

MIN_NEGATIVE_POSTS = 2
MAX_NEWS_AGE = timedelta(hours=6)

_HOUR_SCHEMA = "company string, hour_start timestamp, n_posts bigint, n_negative bigint, sentiment bigint"
COMPANY_HOURS = TableSpec("company_hours", _HOUR_SCHEMA, ("hour_start", "company"))
ALERTS = TableSpec("alerts", _HOUR_SCHEMA, ("hour_start", "company"))

STORY_DAYS = TableSpec(
    "story_days",
    "company string, first_day date, n_stories bigint, n_scored bigint, total_sentiment bigint",
    ("first_day", "company"),
)

NEWS_TIMES = TableSpec(
    "news_times",
    "company string, news_id string, news_fetched_at timestamp",
    ("news_fetched_at", "company"),
)
POST_NEWS_MATCHES = TableSpec(
    "tied_posts",
    """status_id bigint, company string, created_at timestamp, sentiment bigint, news_id string,
    news_fetched_at timestamp""",
    ("created_at", "company"),
    unique=False,
    cluster_by="created_at",
)


def start_alerts(
    statuses: DataFrame,
    watched: WatchList,
    lexicon: Lexicon,
    output: str,
    live: bool = False,
) -> StreamingQuery:
    """Write a row to ``alerts`` for each arrival hour in which most company posts are negative.

    ``company_hours`` holds the running counts. An hour is evaluated once any status from a later
    hour arrives, so each alert is written once, with the full hour's counts. If not ``live``, the
    call blocks until all available input is processed, then evaluates the final hour too. Only
    late posts cause an hour to be re-evaluated, and the new result replaces the previous one.
    """
    hourly_table = COMPANY_HOURS.open(statuses.sparkSession, output)
    alerts_table = ALERTS.open(statuses.sparkSession, output)
    hour = F.col("hour_start")

    def evaluate_alerts(load_range: LoadRange | None, condition: Column) -> None:
        alerts_table.replace_where(
            load_range,
            condition,
            hourly_table.read().filter(condition & _meets_alert_threshold()),
        )

    def get_latest_hour(condition: Column) -> Column:
        return get_column_bounds(hourly_table.read().filter(condition), "hour_start")[1]

    def load_batch(batch_df: DataFrame, load_range: LoadRange) -> None:
        counts_df = (
            watched.scored_mentions(batch_df, lexicon)
            .groupBy(*hourly_table.keys)
            .agg(
                F.count("*").alias("n_posts"),
                F.count_if(F.col("sentiment") < 0).alias("n_negative"),
                F.sum("sentiment").alias("sentiment"),
            )
        )
        upsert_sums(hourly_table, load_range, counts_df)
        min_hour, max_hour = get_column_bounds(batch_df, "hour_start")
        # Include the last stored hour before this batch, as its window may have been open until now.
        start_hour = F.coalesce(get_latest_hour(hour < min_hour), min_hour)
        evaluate_alerts(
            load_range,
            (hour >= start_hour)
            & (hour < F.greatest(max_hour, get_latest_hour(hour > max_hour))),
        )

    text = F.when(is_original(), F.col("text")).alias("text")
    stream_df = statuses.select(
        floor_time("received_at", HOUR).alias("hour_start"), text
    )
    query = start_batch_loads(
        stream_df, load_batch, [hourly_table, alerts_table], output, live
    )
    if not live:
        query.awaitTermination()
        evaluate_alerts(None, hour == get_latest_hour(F.lit(True)))
    return query


def _meets_alert_threshold() -> Column:
    n_negative = F.col("n_negative")
    return (n_negative >= MIN_NEGATIVE_POSTS) & (2 * n_negative > F.col("n_posts"))


def start_story_days(
    fetches: DataFrame, lexicon: Lexicon, output: str, live: bool = False
) -> StreamingQueryGroup:
    """Maintain ``story_days``: daily company sentiment, counting each story on its first-seen day.

    A story is identified by company and description. Spark's state store tracks the days each story
    was seen, keyed by fingerprint, so a batch only updates its own stories. Unreadable feeds are
    written to ``quarantine``.
    """
    daily_table = STORY_DAYS.open(fetches.sparkSession, output)
    feeds_df = parse_feeds(fetches)

    def merge_daily_totals(df: DataFrame) -> DataFrame:
        return merge_summaries(df, daily_table.keys).filter(F.col("n_stories") > 0)

    def load_batch(stories_df: DataFrame, load_range: LoadRange) -> None:
        with cached(_compute_daily_deltas(stories_df)) as deltas_df:
            # Spark only commits state if the batch runs, so force it even when it is already loaded.
            deltas_df.count()
            daily_table.merge(load_range, deltas_df, merge_daily_totals)

    query = start_batch_loads(
        _find_first_seen_stories(feeds_df, lexicon),
        load_batch,
        [daily_table],
        output,
        live,
        "update",
    )
    return with_quarantine(query, filter_unreadable_feeds(feeds_df), output, live)


def _find_first_seen_stories(feeds_df: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return each story seen on a new day, with its earliest occurrence.

    ``first`` is the earliest occurrence so far, and ``former`` is the earliest before this batch.
    """
    news_df = extract_news_records(feeds_df).filter(F.col("description").isNotNull())
    occurrences_df = lexicon.score(news_df, "description").select(
        "company",
        fingerprint("description").alias("story"),
        utc_day("fetched_at").alias("first_day"),
        "sentiment",
        "n_hits",
    )
    # In a streaming query this is the micro-batch timestamp, which stays the same on replay.
    batch_timestamp = F.current_timestamp()
    occurrence = F.struct("first_day", "sentiment", "n_hits", "batch")
    return (
        occurrences_df.dropDuplicates(["company", "story", "first_day"])
        .withColumn("batch", batch_timestamp)
        .groupBy("company", "story")
        .agg(F.collect_list(occurrence).alias("seen"))
        .select(
            "company",
            F.array_min("seen").alias("first"),
            F.array_min(F.filter("seen", lambda x: x.batch != batch_timestamp)).alias(
                "former"
            ),
        )
    )


def _compute_daily_deltas(stories_df: DataFrame) -> DataFrame:
    """Add each story to its first-seen day and retract it from any later day it was counted on."""
    signs = {"first": 1, "former": -1}
    deltas = F.array(
        *(F.col(name).withField("sign", F.lit(sign)) for name, sign in signs.items())
    )
    return (
        stories_df.filter(~F.col("first").eqNullSafe(F.col("former")))
        .select("company", F.inline(F.array_compact(deltas)))
        .groupBy("company", "first_day")
        .agg(
            F.sum("sign").alias("n_stories"),
            F.sum(F.col("sign") * has_hit().cast("int")).alias("n_scored"),
            F.sum(F.col("sign") * F.col("sentiment")).alias("total_sentiment"),
        )
    )


def start_tied_posts(
    statuses: DataFrame,
    news: DataFrame,
    watched: WatchList,
    lexicon: Lexicon,
    output: str,
    live: bool = False,
) -> StreamingQuery:
    """Maintain ``tied_posts``: company posts joined to the latest news from the prior six hours.

    Either stream may lag the other. ``news_times`` retains news for late posts, and incoming news
    is joined to stored posts only for the companies and hours it can affect.
    """
    news_table = NEWS_TIMES.open(statuses.sparkSession, output)
    matches_table = POST_NEWS_MATCHES.open(statuses.sparkSession, output)

    def deduplicate_news(df: DataFrame) -> DataFrame:
        return df.groupBy(*news_table.keys).agg(F.max("news_id").alias("news_id"))

    def load_batch(batch_df: DataFrame, load_range: LoadRange) -> None:
        mentions_df = watched.scored_mentions(
            batch_df.filter("post is not null").select("post.*"), lexicon
        )
        with (
            cached(
                deduplicate_news(batch_df.filter("news is not null").select("news.*"))
            ) as new_news_df,
            cached(
                mentions_df.select("status_id", "company", "created_at", "sentiment")
            ) as new_posts_df,
        ):
            news_table.merge(load_range, new_news_df, deduplicate_news)
            candidate_news_df = _filter_nearby_hours(
                news_table.read(), "news_fetched_at", new_posts_df, "created_at", -1
            )
            matches_table.merge(
                load_range,
                _join_latest_news(new_posts_df, candidate_news_df),
                combine=lambda df: _update_latest_news(df, new_news_df),
                affected=lambda df: _filter_nearby_hours(
                    df, "created_at", new_news_df, "news_fetched_at", 1
                ),
            )

    post_struct = F.struct("status_id", "created_at", "text").alias("post")
    fetched_at = F.col("fetched_at").alias("news_fetched_at")
    news_struct = F.struct("company", "news_id", fetched_at).alias("news")
    stream_df = (
        originals(statuses)
        .select(post_struct)
        .unionByName(news.select(news_struct), allowMissingColumns=True)
    )
    return start_batch_loads(
        stream_df, load_batch, [news_table, matches_table], output, live
    )


def _filter_nearby_hours(
    df: DataFrame,
    time_col: str,
    other_df: DataFrame,
    other_time_col: str,
    direction: int,
) -> DataFrame:
    """Keep rows whose hour is within ``MAX_NEWS_AGE`` of a same-company row in ``other_df``.

    ``direction`` is 1 to look forward from the ``other_df`` row's hour and -1 to look back.
    """
    offsets = [direction * n for n in range(MAX_NEWS_AGE // HOUR + 1)]
    hours = F.array(
        *(shift_time(floor_time(other_time_col, HOUR), HOUR, n) for n in offsets)
    )
    join_keys_df = checkpoint(
        other_df.select("company", F.explode(hours).alias("hour")).distinct()
    )
    min_hour, max_hour = get_column_bounds(join_keys_df, "hour")
    in_range_df = df.filter(
        F.col(time_col).between(min_hour, shift_time(max_hour, HOUR))
    )
    hourly_df = in_range_df.withColumn("hour", floor_time(time_col, HOUR))
    return lookup_join(hourly_df, join_keys_df, ["company", "hour"], "left_semi").drop(
        "hour"
    )


def _join_latest_news(posts_df: DataFrame, news_df: DataFrame) -> DataFrame:
    return as_of_join(
        posts_df, news_df, "company", "created_at", "news_fetched_at", MAX_NEWS_AGE
    )


def _update_latest_news(matches_df: DataFrame, news_df: DataFrame) -> DataFrame:
    """Update each post's matched news item if ``news_df`` contains a more recent match."""
    news_cols = ["news_fetched_at", "news_id"]
    joined_df = _join_latest_news(
        matches_df.withColumn("held", F.struct(*news_cols)).drop(*news_cols), news_df
    )
    latest_news = F.greatest("held", F.struct(*news_cols))
    return joined_df.withColumns({name: latest_news[name] for name in news_cols}).drop(
        "held"
    )


def stream_company_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert per arrival hour in which most posts about a watched company are negative."""
    tables = Tables(spark, data_dir)
    output = new_scratch_dir(spark, "alerts")
    watch_list = WatchList(tables["companies"])
    lexicon = Lexicon.last_wins(tables["lexicon"])
    start_alerts(
        tables.follow("statuses"), watch_list, lexicon, output
    ).awaitTermination()
    return ALERTS.read(spark, output)


def stream_feed_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily company sentiment from streamed feeds, counting each story when first seen."""
    tables = Tables(spark, data_dir)
    output = new_scratch_dir(spark, "story-days")
    lexicon = Lexicon.summed(tables["lexicon"])
    start_story_days(tables.follow("feed_fetches"), lexicon, output).awaitTermination()
    return STORY_DAYS.read(spark, output)


def stream_post_latest_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each streamed post about a company, joined to that company's latest news."""
    tables = Tables(spark, data_dir)
    output = new_scratch_dir(spark, "tied-posts")
    watch_list = WatchList(tables["companies"])
    lexicon = Lexicon.last_wins(tables["lexicon"])
    streams = tables.follow("statuses"), tables.follow("news_items")
    start_tied_posts(*streams, watch_list, lexicon, output).awaitTermination()
    return POST_NEWS_MATCHES.read(spark, output)

"""Post emotion reports by language, location, author and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodwire.functions.measures import emotion_label
from moodwire.functions.places import has_location
from moodwire.operators import posts
from moodwire.operators.columns import with_struct_fields
from moodwire.operators.emotion import MEASURES, aggregate_emotion, with_means
from moodwire.operators.joins import lookup_join
from moodwire.operators.ranking import top_k_per_group
from moodwire.operators.scoring import Lexicon
from moodwire.sources.tables import Tables
from moodwire.storage.scratch import checkpoint

TOP_POSTS = 10


def aggregate_emotion_by_language(statuses: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Aggregate emotion per author language with a formatted ``summary``, without deduplicating posts."""
    summaries = aggregate_emotion(
        lexicon.score(posts.select_post_texts(statuses, posts.author_lang())), ["lang"]
    )
    return with_means(summaries).withColumn(
        "summary", emotion_label(*map(F.col, MEASURES))
    )


def aggregate_emotion_by_location(statuses: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Roll up the emotion of posts with a country, state and city; ``''`` marks a rolled-up level."""
    levels = ["country", "state_code", "city"]
    location = F.struct(posts.country(), *posts.state_and_city()).alias("location")
    posts_with_location = with_struct_fields(
        posts.select_post_texts(statuses, location), F.col("location")
    )
    city_totals = aggregate_emotion(
        lexicon.score(posts_with_location.filter(has_location("country"))), levels
    )
    rollup_totals = city_totals.rollup(*levels).agg(
        *(F.sum(name).alias(name) for name in MEASURES)
    )
    return with_means(rollup_totals.fillna("", levels))


def aggregate_emotion_by_author(statuses: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Aggregate deduplicated posts per author: emotion, active days and latest non-null follower count."""
    versions = posts.select_post_versions(
        statuses, "author_id", "created_at", "author.followers_count"
    )
    sort_key = F.struct("created_at", "status_id")
    follower_count = F.max_by(
        "followers_count", F.when(F.isnotnull("followers_count"), sort_key)
    )
    profiles = aggregate_emotion(
        posts.keep_first_versions(lexicon.score(versions)),
        ["author_id"],
        F.count_distinct(posts.created_day()).alias("n_days"),
        follower_count.alias("follower_count"),
    )
    return with_means(profiles).select(
        "author_id",
        *MEASURES,
        "mean_sentiment",
        "mean_passion",
        "n_days",
        "follower_count",
    )


def compute_histogram_by_country(statuses: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Compute each sentiment score's share and cumulative share per country, without deduplicating posts."""
    counts = (
        lexicon.score(posts.select_post_texts(statuses, posts.country()))
        .groupBy("country", "sentiment")
        .agg(F.count("*").alias("n_posts"))
    )
    country_window = Window.partitionBy("country")
    n_total = F.sum("n_posts").over(country_window)
    n_cumulative = F.sum("n_posts").over(country_window.orderBy("sentiment"))
    return counts.withColumns(
        {
            "share": F.col("n_posts") / n_total,
            "cumulative_share": n_cumulative / n_total,
        }
    )


def get_daily_top_posts(
    statuses: DataFrame, lexicon: Lexicon, k: int = TOP_POSTS
) -> DataFrame:
    """Return the top ``k`` posts per day by passion.

    The text is dropped before ranking to reduce shuffle size, then joined back for the top posts.
    """
    scored = lexicon.score(
        posts.select_post_versions(statuses, posts.created_day(), "author_id")
    )
    candidates = posts.keep_first_versions(scored.drop("text")).filter(
        F.col("passion") > 0
    )
    top_posts = top_k_per_group(
        candidates, ["created_day"], [F.desc("passion"), "status_id"], k
    )
    join_keys = ["status_id", "received_at"]
    return (
        lookup_join(
            statuses.select(*join_keys, "text"), checkpoint(top_posts), join_keys
        )
        .select(
            "created_day",
            "rank_no",
            "status_id",
            "author_id",
            "text",
            "sentiment",
            "passion",
        )
        .distinct()
    )


def language_emotion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return post emotion metrics per author language."""
    tables = Tables(spark, data_dir)
    return aggregate_emotion_by_language(
        tables["statuses"], Lexicon.last_wins(tables["lexicon"])
    )


def location_emotion_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return post emotion metrics per city, state and country, plus a grand total."""
    tables = Tables(spark, data_dir)
    return aggregate_emotion_by_location(
        tables["statuses"], Lexicon.last_wins(tables["lexicon"])
    )


def author_emotion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return emotion and activity metrics per author."""
    tables = Tables(spark, data_dir)
    return aggregate_emotion_by_author(
        tables["statuses"], Lexicon.last_wins(tables["lexicon"])
    )


def sentiment_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of post sentiment scores per country."""
    tables = Tables(spark, data_dir)
    return compute_histogram_by_country(
        tables["statuses"], Lexicon.last_wins(tables["lexicon"])
    )


def most_passionate_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten posts per day by passion, regardless of polarity."""
    tables = Tables(spark, data_dir)
    return get_daily_top_posts(tables["statuses"], Lexicon.last_wins(tables["lexicon"]))

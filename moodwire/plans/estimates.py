"""Approximate aggregations using mergeable sketches whose size is bounded regardless of post count."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire.functions.measures import polarity
from moodwire.functions.text import words
from moodwire.functions.times import is_on_day
from moodwire.operators import posts
from moodwire.operators.columns import with_column_computed_once
from moodwire.operators.mentions import WatchList, explode_companies
from moodwire.operators.scoring import Lexicon
from moodwire.sources.tables import Tables
from moodwire.storage.outputs import overwrite_daily_partitions
from moodwire.storage.scratch import new_scratch_dir

# A theta sketch with 2^14 entries is exact up to that many distinct authors and has a standard
# error of 0.8% above that. Unlike HyperLogLog, its estimate does not depend on row order.
AUDIENCE_LG_ENTRIES = 14

PERCENTILES = (1, 10, 50, 90, 99)
# The relative rank error is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000

# The count error is below 0.05% of the total word count, so this threshold includes every word
# with a share of at least 0.2% and excludes every word below 0.1%.
MIN_FREQUENT_WORD_SHARE = 0.0015
MAX_TRACKED_WORDS = 10_000


def write_daily_audiences(
    statuses: DataFrame, watched: WatchList, output: str, day: date | None = None
) -> DataFrame:
    """Write author sketches per company and day to ``daily_audiences``, only for ``day`` if given."""
    if day is not None:
        statuses = statuses.filter(is_on_day(F.col("created_at"), day))
    sketches = (
        explode_companies(
            watched.tag(statuses.select("created_at", "author_id", "text"))
        )
        .groupBy("company", posts.created_day())
        .agg(
            F.count("*").alias("n_posts"),
            F.theta_sketch_agg("author_id", AUDIENCE_LG_ENTRIES).alias("authors"),
        )
    )
    return overwrite_daily_partitions(
        sketches, output, "daily_audiences", "created_day", day
    )


def estimate_weekly_audiences(daily_sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct authors per company and week (starting Monday)."""
    merged_sketch = F.theta_union_agg("authors", AUDIENCE_LG_ENTRIES)
    return daily_sketches.groupBy(
        "company", F.trunc("created_day", "week").alias("week_start")
    ).agg(
        F.sum("n_posts").alias("n_posts"),
        F.theta_sketch_estimate(merged_sketch).alias("n_authors"),
    )


def estimate_impact_percentiles(statuses: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Estimate daily percentiles of ``impact``: post sentiment times the author's follower count."""
    followers = F.col("followers_count")
    texts = posts.select_post_texts(
        statuses, posts.created_day(), "author.followers_count"
    )
    probabilities = [pct / 100 for pct in PERCENTILES]
    impacts = F.percentile_approx(
        F.col("sentiment") * followers, probabilities, PERCENTILE_ACCURACY
    )
    impact_by_pct = F.map_from_arrays(F.lit(list(PERCENTILES)), "impacts")
    return (
        lexicon.score(texts.filter(followers.isNotNull()))
        .groupBy("created_day")
        .agg(F.count("*").alias("n_posts"), impacts.alias("impacts"))
        .select(
            "created_day", "n_posts", F.explode(impact_by_pct).alias("pct", "impact")
        )
        .select("created_day", "pct", "n_posts", "impact")
    )


def estimate_frequent_words(statuses: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Estimate the most frequent words in positive and in negative posts in a single pass."""
    tokenized = with_column_computed_once(
        posts.select_post_texts(statuses), "words", words("text")
    ).select("words")
    k = F.lit(int(1 / MIN_FREQUENT_WORD_SHARE * 1.5))
    top_words = F.call_function(
        "approx_top_k", F.col("word"), k, F.lit(MAX_TRACKED_WORDS)
    )
    return (
        lexicon.score_words(tokenized, F.col("words"))
        .filter(F.col("sentiment") != 0)
        .select(
            polarity(F.col("sentiment")).alias("polarity"),
            F.explode("words").alias("word"),
        )
        .groupBy("polarity")
        .agg(top_words.alias("top"), F.count("*").alias("n_words"))
        .select("polarity", F.inline("top").alias("word", "n_uses"), "n_words")
        .filter(F.col("n_uses") >= MIN_FREQUENT_WORD_SHARE * F.col("n_words"))
    )


def approx_company_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate number of distinct authors mentioning each company per week."""
    tables = Tables(spark, data_dir)
    output = new_scratch_dir(spark, "audiences")
    daily_sketches = write_daily_audiences(
        tables["statuses"], WatchList(tables["companies"]), output
    )
    return estimate_weekly_audiences(daily_sketches)


def approx_impact_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate daily percentiles of post impact, for setting alert thresholds."""
    tables = Tables(spark, data_dir)
    return estimate_impact_percentiles(
        tables["statuses"], Lexicon.last_wins(tables["lexicon"])
    )


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent words in positive and in negative posts, with approximate counts."""
    tables = Tables(spark, data_dir)
    return estimate_frequent_words(
        tables["statuses"], Lexicon.last_wins(tables["lexicon"])
    )

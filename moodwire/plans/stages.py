"""Intermediate tables of matched scoring, for debugging unexpected scores or totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire.functions.measures import total
from moodwire.functions.places import has_location
from moodwire.operators.posts import EXCLUDED_LANG, clean_posts, flatten, originals
from moodwire.operators.scoring import (
    Lexicon,
    explode_words,
    has_hit,
    aggregate_matched_sentiment,
    join_word_hits,
)
from moodwire.sources.tables import Tables


def flat_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten every delivered status that has a place into the ten post fields."""
    return flatten(Tables(spark, data_dir)["statuses"])


def fully_located_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flattened statuses whose country, state and city are all set."""
    return flat_statuses(spark, data_dir).filter(has_location())


def flat_originals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flattened statuses, excluding retweets."""
    return flatten(originals(Tables(spark, data_dir)["statuses"]))


def posts_to_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flattened original posts that have text and a non-excluded author language."""
    return clean_posts(Tables(spark, data_dir)["statuses"], EXCLUDED_LANG)


def post_word_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the posts to score into one row per word occurrence."""
    return explode_words(posts_to_score(spark, data_dir), ["id"])


def post_word_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each word occurrence in the posts to score to all matching lexicon entries."""
    return join_word_hits(
        post_word_occurrences(spark, data_dir), Tables(spark, data_dir)["lexicon"]
    )


def post_id_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summed word scores per post id, before they are joined back to the posts."""
    lexicon = Lexicon.summed(Tables(spark, data_dir)["lexicon"])
    return aggregate_matched_sentiment(
        lexicon.score(posts_to_score(spark, data_dir)), ["id"]
    )


def news_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the news record count, the count with a lexicon hit and the total score."""
    tables = Tables(spark, data_dir)
    scored = Lexicon.summed(tables["lexicon"]).score(
        tables["news_items"], "description"
    )
    return scored.agg(
        F.count("*").alias("n_news"),
        F.count_if(has_hit()).alias("n_scored"),
        total("sentiment").alias("total_sentiment"),
    )

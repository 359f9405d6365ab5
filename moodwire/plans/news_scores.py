"""Per-record news scoring. Only the description is scored, and markup is not stripped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodwire.operators.phrases import score_phrases
from moodwire.operators.scoring import Lexicon, explode_words, has_hit, join_word_hits
from moodwire.sources.tables import Tables
from moodwire.storage.outputs import overwrite_table
from moodwire.storage.scratch import new_scratch_dir


def write_matched_news(news: DataFrame, lexicon: Lexicon, output: str) -> DataFrame:
    """Write the records with a lexicon match to ``scored_news``, with their ``sentiment``.

    News ids are unique, so no aggregation or shuffle is needed.
    """
    matched = lexicon.score(news, "description").filter(has_hit())
    scored = matched.select(
        "news_id", "company", "title", "link", "description", "sentiment"
    )
    return overwrite_table(scored, output, "scored_news")


def write_all_news(news: DataFrame, lexicon: Lexicon, output: str) -> DataFrame:
    """Write every record to ``scored_news``, with its sentiment and passion."""
    return overwrite_table(
        lexicon.score(news, "description").drop("n_hits"), output, "scored_news"
    )


def news_scored_matched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the news records with a lexicon match, summing the scores of duplicate lexicon entries."""
    tables = Tables(spark, data_dir)
    output = new_scratch_dir(spark, "scored-news")
    return write_matched_news(
        tables["news_items"], Lexicon.summed(tables["lexicon"]), output
    )


def news_scored_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every news record's sentiment and passion, or 0 if it has no lexicon match."""
    tables = Tables(spark, data_dir)
    scored = Lexicon.last_wins(tables["lexicon"]).score(
        tables["news_items"], "description"
    )
    return scored.select("news_id", "company", "title", "sentiment", "passion")


def news_word_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each word occurrence to its matching lexicon entries to explain the news scores."""
    tables = Tables(spark, data_dir)
    occurrences = explode_words(tables["news_items"], ["news_id"], "description")
    return join_word_hits(occurrences, tables["lexicon"])


def phrase_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score news including multi-word entries such as ``not good``, which word matching misses."""
    tables = Tables(spark, data_dir)
    news = tables["news_items"].select("news_id", "description")
    return score_phrases(news, tables["lexicon"], "description").drop("description")

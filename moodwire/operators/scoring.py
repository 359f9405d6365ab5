"""Lexicon-based text scoring.

*Sentiment* is the sum of a text's word scores. *Passion* is the sum of their absolute values, so
positive and negative words do not cancel out. No negation handling, stemming or weighting is
applied.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodwire.functions.text import words
from moodwire.operators.columns import with_column_computed_once, with_struct_fields
from moodwire.operators.emotion import merge_summaries
from moodwire.operators.joins import find_hot_keys_from_counts, lookup_join, salted_join
from moodwire.operators.word_table import WordLookupTable
from moodwire.storage.scratch import checkpoint


def deduplicate_entries(entries: DataFrame) -> DataFrame:
    """Return one row per word with its last ``score`` and ``line_no``, plus ``n_entries``."""
    return entries.groupBy("word").agg(
        F.max_by("score", "line_no").alias("score"),
        F.max("line_no").alias("line_no"),
        F.count("*").alias("n_entries"),
    )


class Lexicon(WordLookupTable):
    """A lookup table with one score per word. Constructors differ in how they handle duplicates."""

    @classmethod
    def last_wins(cls, entries: DataFrame) -> Lexicon:
        """Build a lexicon that keeps the last entry for each word."""
        return cls(
            deduplicate_entries(entries).withColumn(
                "value", F.col("score").cast("bigint")
            )
        )

    @classmethod
    def summed(cls, entries: DataFrame) -> Lexicon:
        """Build a lexicon that sums duplicate entries, matching a join with the raw word list."""
        return cls(entries.groupBy("word").agg(F.sum("score").alias("value")))

    def score(self, df: DataFrame, text_col: Column | str = "text") -> DataFrame:
        """Add ``sentiment``, ``passion`` and ``n_hits`` (the number of lexicon matches)."""
        return self.score_words(df, words(text_col))

    def score_words(self, df: DataFrame, words_col: Column) -> DataFrame:
        """Add the same columns as :meth:`score` for text that is already tokenized."""
        terms = {
            "sentiment": lambda score: score,
            "passion": F.abs,
            "n_hits": lambda _: F.lit(1),
        }
        return self.sum_up(df, words_col, terms, "bigint")

    def split_words(self, df: DataFrame, words_col: Column) -> DataFrame:
        """Add ``n_words``, ``sentiment``, ``n_hits`` and the distinct ``unlisted`` words."""
        tokenized = with_column_computed_once(df, "_words", words_col)
        hits = F.array_compact("_scores")
        unlisted = F.filter(
            "_words", lambda _word, position: F.get("_scores", position).isNull()
        )
        word_stats = F.struct(
            F.size("_words").alias("n_words"),
            F.aggregate(hits, F.lit(0).cast("bigint"), lambda acc, x: acc + x).alias(
                "sentiment"
            ),
            F.size(hits).alias("n_hits"),
            F.array_distinct(unlisted).alias("unlisted"),
        )
        with_scores = self.look_up(tokenized, F.col("_words"), "_scores")
        return with_struct_fields(with_scores, word_stats).drop("_words", "_scores")


def has_hit() -> Column:
    """Return whether a scored row has a lexicon match. Its scores may still sum to 0."""
    return F.col("n_hits") > 0


def aggregate_matched_sentiment(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum ``sentiment`` for each key that has at least one lexicon match."""
    return (
        scored.filter(has_hit())
        .groupBy(*keys)
        .agg(F.sum("sentiment").alias("sentiment"))
    )


def score_matched(
    df: DataFrame, lexicon: Lexicon, keys: Sequence[str], text_col: str = "text"
) -> DataFrame:
    """Add the per-key total ``sentiment`` to each row, dropping keys with no lexicon match."""
    scored = lexicon.score(df, text_col).select(
        *keys, "sentiment", "n_hits", F.lit(1).alias("count")
    )
    totals = checkpoint(merge_summaries(scored, keys))
    matched = totals.filter(has_hit()).select(*keys, "sentiment")
    return salted_join(df, matched, keys, hot=find_hot_keys_from_counts(totals, keys))


def explode_words(
    df: DataFrame, keep_cols: Sequence[str], text_col: str = "text"
) -> DataFrame:
    """Return one row per word occurrence: ``keep_cols``, zero-based ``word_no`` and ``word``."""
    return df.select(*keep_cols, F.posexplode(words(text_col)).alias("word_no", "word"))


def join_word_hits(occurrences: DataFrame, entries: DataFrame) -> DataFrame:
    """Join each word occurrence to the ``line_no`` and ``score`` of every matching entry."""
    hits = lookup_join(occurrences, entries, ["word"])
    return hits.select(*occurrences.columns, "line_no", "score")

"""Score text using multi-word lexicon entries, such as ``not good``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodwire.functions.text import words
from moodwire.operators.columns import with_column_computed_once, with_struct_fields
from moodwire.operators.word_table import WordLookupTable


def score_phrases(df: DataFrame, entries: DataFrame, text_col: str) -> DataFrame:
    """Add ``sentiment``, ``n_matches`` and ``n_phrases``, the number of multi-word matches.

    Entries are tokenized the same way as the text and deduplicated, keeping the last occurrence.
    Matching is greedy from left to right, longest entry first, so matches never overlap.
    """
    phrases = (
        entries.select(words("word").alias("words"), "score", "line_no")
        .filter(F.size("words") > 0)
        .groupBy(
            F.array_join("words", " ").alias("word"), F.size("words").alias("length")
        )
        .agg(F.max_by("score", "line_no").alias("score"))
    )
    lookup_table = WordLookupTable(
        phrases.withColumn("value", F.struct("length", "score"))
    )
    # Safe to collect: a lexicon of n words in total has fewer than sqrt(2n) distinct entry lengths.
    lengths = phrases.agg(F.sort_array(F.collect_set("length"), asc=False)).first()[
        0
    ] or [1]

    def build_ngrams(_word: Column, position: Column) -> Column:
        return F.array(
            *(F.array_join(F.slice("_words", position + 1, n), " ") for n in lengths)
        )

    def add_start_position(entry: Column, ngram_index: Column) -> Column:
        start = F.floor(ngram_index / len(lengths))
        return F.when(entry.isNotNull(), entry.withField("start", start))

    tokenized = with_column_computed_once(df, "_words", words(text_col))
    matched = lookup_table.look_up(
        tokenized, F.flatten(F.transform("_words", build_ngrams)), "_found"
    )
    zero = F.lit(0).cast("bigint")
    matches = F.array_compact(F.transform("_found", add_start_position))
    totals = F.aggregate(
        matches, _build_accumulator(zero, zero, zero, zero), _accumulate_non_overlapping
    )
    return with_struct_fields(matched, totals).drop("_words", "_found", "_resume_at")


def _accumulate_non_overlapping(so_far: Column, match: Column) -> Column:
    updated = _build_accumulator(
        so_far.sentiment + match.score,
        so_far.n_matches + 1,
        so_far.n_phrases + (match.length > 1).cast("bigint"),
        match.start + match.length,
    )
    return F.when(match.start >= so_far["_resume_at"], updated).otherwise(so_far)


def _build_accumulator(
    sentiment: Column, n_matches: Column, n_phrases: Column, resume_at: Column
) -> Column:
    return F.struct(
        sentiment.alias("sentiment"),
        n_matches.alias("n_matches"),
        n_phrases.alias("n_phrases"),
        resume_at.alias("_resume_at"),
    )

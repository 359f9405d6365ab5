"""Per-post sentiment scores, and reports on how the scoring method affects them.

*Matched* scoring sums all lexicon entries for a word, excludes one author language, aggregates rows
by id and drops ids with no lexicon match. *Keep-all* scoring uses the last entry for each word
and scores every row independently.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire.functions.measures import total
from moodwire.functions.places import has_location
from moodwire.functions.text import UNICODE_WORD, words
from moodwire.functions.times import utc_day
from moodwire.operators import posts
from moodwire.operators.joins import salted_join
from moodwire.operators.posts import EXCLUDED_LANG
from moodwire.operators.scoring import (
    Lexicon,
    has_hit,
    aggregate_matched_sentiment,
    score_matched,
)
from moodwire.operators.word_table import WordLookupTable
from moodwire.sources.tables import Tables
from moodwire.storage.outputs import overwrite_table
from moodwire.storage.scratch import checkpoint, new_scratch_dir


def write_matched_posts(
    statuses: DataFrame,
    lexicon: Lexicon,
    output: str,
    exclude_lang: str | None = EXCLUDED_LANG,
) -> DataFrame:
    """Apply matched scoring to the flattened clean posts and write them to ``scored_posts``."""
    scored = score_matched(posts.clean_posts(statuses, exclude_lang), lexicon, ["id"])
    return overwrite_table(scored, output, "scored_posts")


def write_all_posts(statuses: DataFrame, lexicon: Lexicon, output: str) -> DataFrame:
    """Write all flattened clean posts to ``scored_posts``, with per-row sentiment and passion."""
    scored = lexicon.score(posts.clean_posts(statuses)).drop("n_hits")
    return overwrite_table(scored, output, "scored_posts")


def score_all_posts(statuses: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Compute ``sentiment`` and ``passion`` for each clean post."""
    columns = [posts.post_id(), "received_at", "author.lang"]
    clean_df = posts.select_post_texts(statuses.filter(posts.is_clean()), *columns)
    return lexicon.score(clean_df).drop("text", "n_hits")


def extract_locations(statuses: DataFrame) -> DataFrame:
    """Return statuses that have a country, with city, state and a flag for whether both are set."""
    located = statuses.filter(F.col("place.country") != "").select(
        "status_id",
        "received_at",
        (~posts.is_original()).alias("retweet"),
        posts.country(),
        *posts.state_and_city(),
    )
    return located.withColumn("has_location", has_location("country"))


def compute_filter_funnel(statuses: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Count the statuses remaining after each matched-scoring filter, per arrival day."""
    filters = {
        "n_received": F.lit(True),
        "n_placed": posts.has_place(),
        "n_original": posts.is_original(),
        "n_complete": posts.is_complete(),
        "n_not_en": posts.is_not_in_lang(EXCLUDED_LANG),
    }
    cumulative_filters = accumulate(
        filters.values(), lambda acc, condition: acc & condition
    )
    flagged = statuses.select(
        utc_day("received_at").alias("arrival_day"),
        "text",
        *(
            condition.alias(name)
            for name, condition in zip(filters, cumulative_filters)
        ),
    )
    return (
        lexicon.score(flagged, _text_if(F.col("n_not_en")))
        .withColumn("n_scored", has_hit())
        .groupBy("arrival_day")
        .agg(*(F.count_if(name).alias(name) for name in [*filters, "n_scored"]))
    )


def compare_scoring_modes(statuses: DataFrame, entries: DataFrame) -> DataFrame:
    """Compare matched and keep-all scoring of the clean posts, per author language."""
    scores = F.struct(
        F.max_by("score", "line_no").alias("last"), F.sum("score").alias("summed")
    )
    score_lookup = WordLookupTable(entries.groupBy("word").agg(scores.alias("value")))
    terms = {
        "own": lambda s: s.last,
        "sentiment": lambda s: s.summed,
        "n_hits": lambda _: F.lit(1),
    }
    clean_df = posts.select_post_texts(
        statuses.filter(posts.is_clean()), "status_id", "author.lang"
    )
    scored = checkpoint(
        score_lookup.sum_up(clean_df, words("text"), terms, "bigint").drop("text")
    )

    is_included = F.col("lang") != EXCLUDED_LANG
    totals = aggregate_matched_sentiment(scored.filter(is_included), ["status_id"])
    matched_score = F.when(is_included, F.col("sentiment"))
    return (
        salted_join(
            scored.select("status_id", "lang", "own"), totals, ["status_id"], "left"
        )
        .groupBy("lang")
        .agg(
            F.count("*").alias("n_posts"),
            F.count(matched_score).alias("n_matched"),
            F.count_if(matched_score != F.col("own")).alias("n_different"),
            total("own").alias("own_total"),
            total(matched_score).alias("matched_total"),
        )
    )


def compare_tokenizers(statuses: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Compare scores under ASCII and Unicode tokenization, per author language."""
    scored = lexicon.score(posts.select_post_texts(statuses, posts.author_lang()))
    ascii_scored = scored.select("lang", "text", F.col("sentiment").alias("ascii"))
    # Both tokenizers agree on text with only single-byte characters, so it is tokenized only once.
    has_multibyte = F.octet_length("text") > F.length("text")
    unicode_score = F.when(has_multibyte, F.col("sentiment")).otherwise(F.col("ascii"))
    return (
        lexicon.score_words(ascii_scored, words(_text_if(has_multibyte), UNICODE_WORD))
        .groupBy("lang")
        .agg(
            F.count("*").alias("n_posts"),
            F.count_if(unicode_score != F.col("ascii")).alias("n_changed"),
            F.sum("ascii").alias("ascii_total"),
            F.sum(unicode_score).alias("unicode_total"),
        )
    )


def _text_if(condition: Column) -> Column:
    return F.when(condition, F.col("text"))


def posts_scored_matched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply matched scoring to the stored statuses as a single batch."""
    tables = Tables(spark, data_dir)
    output = new_scratch_dir(spark, "scored-posts")
    scored = write_matched_posts(
        tables["statuses"], Lexicon.summed(tables["lexicon"]), output
    )
    return scored.select("id", "text", "lang", "sentiment")


def posts_scored_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every clean post, regardless of language or whether it matches the lexicon."""
    tables = Tables(spark, data_dir)
    return score_all_posts(tables["statuses"], Lexicon.last_wins(tables["lexicon"]))


def post_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize every delivered status into the words used for scoring."""
    statuses = Tables(spark, data_dir)["statuses"]
    return statuses.select("status_id", "received_at", words("text").alias("words"))


def located_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location of each status that has a country."""
    return extract_locations(Tables(spark, data_dir)["statuses"])


def post_filter_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each day's statuses that pass each successive scoring filter."""
    tables = Tables(spark, data_dir)
    return compute_filter_funnel(tables["statuses"], Lexicon.summed(tables["lexicon"]))


def scoring_mode_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare matched and keep-all scoring on the same posts."""
    tables = Tables(spark, data_dir)
    return compare_scoring_modes(tables["statuses"], tables["lexicon"])


def unicode_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how scores change when tokenization keeps accented and non-Latin words intact."""
    tables = Tables(spark, data_dir)
    return compare_tokenizers(tables["statuses"], Lexicon.last_wins(tables["lexicon"]))

"""Estimate word scores by supervised learning or by propagation from the lexicon.

Both approaches keep the tokenized posts and the word scores in distributed tables, so neither the
posts nor the vocabulary has to fit on one machine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire.functions.measures import POLARITIES
from moodwire.functions.text import words
from moodwire.models.naive_bayes import is_labelled
from moodwire.models.post_blocks import propagate_scores
from moodwire.models.ridge import fit_word_weights
from moodwire.operators import posts
from moodwire.operators.scoring import Lexicon, explode_words, deduplicate_entries
from moodwire.sources.tables import Tables
from moodwire.storage.outputs import overwrite_table
from moodwire.storage.scratch import new_scratch_dir

PROPAGATION_STEPS = 5

MIN_POSTS = 5
PENALTY = 10.0
TOLERANCE = 0.005


def propagate_lexicon(
    statuses: DataFrame, lexicon: Lexicon, n_iterations: int = PROPAGATION_STEPS
) -> DataFrame:
    """Return ``n_posts`` and a propagated ``score`` for each word missing from the lexicon.

    Each iteration sets every post's score to the mean of its distinct words, then every missing
    word's score (initially 0) to the mean of its posts. Lexicon words keep their score.
    """
    posts_df = posts.keep_first_versions(posts.select_post_versions(statuses))
    post_words = lexicon.split_words(posts_df, F.array_distinct(words("text")))
    return propagate_scores(post_words, n_iterations)


def learn_weights(labeled: DataFrame, min_posts: int = MIN_POSTS) -> DataFrame:
    """Return ``n_posts`` and ``weight`` per word, so that a post's summed weights predict polarity.

    Fits a ridge regression without an intercept, on targets -1, 0 and 1.
    """
    target = F.array_position(F.lit(list(POLARITIES)), F.col("polarity")) - 2
    training_df = (
        labeled.filter(is_labelled())
        .withColumn("target", target)
        .repartition("post_id")
    )
    post_cols = ["post_id", "target"]
    term_counts = (
        explode_words(training_df, post_cols).groupBy(*post_cols, "word").count()
    )
    return fit_word_weights(term_counts, min_posts, PENALTY, TOLERANCE)


def write_learned_list(
    labeled: DataFrame, entries: DataFrame, output: str
) -> DataFrame:
    """Write the learned weights, joined with the current lexicon scores, to ``learned_words``."""
    lexicon_df = deduplicate_entries(entries).select(
        "word", F.col("score").alias("lexicon_score")
    )
    return overwrite_table(
        learn_weights(labeled).join(lexicon_df, "word", "left"), output, "learned_words"
    )


def lexicon_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate lexicon scores to out-of-lexicon words that appear in the same posts."""
    tables = Tables(spark, data_dir)
    return propagate_lexicon(tables["statuses"], Lexicon.last_wins(tables["lexicon"]))


def learned_word_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn a lexicon from the hand-labelled posts."""
    tables = Tables(spark, data_dir)
    output = new_scratch_dir(spark, "learned-words")
    return write_learned_list(tables["labeled_posts"], tables["lexicon"], output)

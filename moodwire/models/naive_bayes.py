"""A multinomial naive Bayes classifier for post polarity, with Laplace (add-one) smoothing.

The model is a table with one row per polarity and word. There is no feature hashing or vocabulary
size limit, and the vocabulary never has to fit on one machine.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodwire.functions.measures import POLARITIES, or_zero, total
from moodwire.functions.text import fingerprint, words
from moodwire.operators.joins import Join, choose_join_strategy, lookup_join
from moodwire.operators.scoring import explode_words
from moodwire.sources.tables import Tables, create_local_dataframe
from moodwire.storage.outputs import overwrite_table
from moodwire.storage.scratch import (
    checkpoint,
    checkpoint_with_metrics,
    new_scratch_dir,
)

log = logging.getLogger(__name__)

# Polarities whose log weights are within this margin are tied. Ties are broken alphabetically.
TIE_MARGIN = 1e-9

LABELS_SCHEMA = "polarity string, n_posts bigint"
PARAMETERS_SCHEMA = "polarity string, word string, n_uses bigint, log_likelihood double, log_prior double"


def is_labelled() -> Column:
    """Return whether a hand-labelled post has one of the three valid polarities."""
    return F.col("polarity").isin(*POLARITIES)


@dataclass
class NaiveBayes:
    """A trained model: post counts per polarity (None for unlabelled posts) and parameters."""

    n_posts: dict[str | None, int]
    parameters: DataFrame

    @classmethod
    def train(cls, labeled: DataFrame) -> NaiveBayes:
        """Train a model on the word counts of all posts with a valid label."""
        label = F.when(is_labelled(), F.col("polarity"))
        n_posts = dict(labeled.groupBy(label).count().collect())
        log.info(
            "%d of %d posts have no usable label",
            n_posts.get(None, 0),
            sum(n_posts.values()),
        )
        word_counts, totals = checkpoint_with_metrics(
            explode_words(labeled.filter(is_labelled()), ["polarity"])
            .groupBy("word")
            .agg(*_count_by_polarity("{}")),
            n_words=F.count("word"),
            **{polarity: total(polarity) for polarity in POLARITIES},
        )
        log_priors = _log_priors(n_posts)

        def build_parameter_struct(polarity: str) -> Column:
            likelihood = (F.col(polarity) + 1) / (totals[polarity] + totals["n_words"])
            return F.struct(
                F.lit(polarity).alias("polarity"),
                "word",
                F.col(polarity).alias("n_uses"),
                F.log(likelihood).alias("log_likelihood"),
                F.lit(log_priors.get(polarity)).cast("double").alias("log_prior"),
            )

        parameters = word_counts.select(
            F.inline(F.array(*map(build_parameter_struct, POLARITIES)))
        )
        return cls(n_posts, parameters.filter(F.col("log_prior").isNotNull()))

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> NaiveBayes:
        """Load a saved model."""
        n_posts = dict(
            spark.read.schema(LABELS_SCHEMA).parquet(f"{model_dir}/labels").collect()
        )
        return cls(
            n_posts,
            spark.read.schema(PARAMETERS_SCHEMA).parquet(f"{model_dir}/parameters"),
        )

    def save(self, model_dir: str) -> None:
        """Save the model as the ``labels`` and ``parameters`` tables."""
        labels = create_local_dataframe(
            self.parameters.sparkSession, self.n_posts.items(), LABELS_SCHEMA
        )
        overwrite_table(labels, model_dir, "labels")
        overwrite_table(self.parameters, model_dir, "parameters")

    def classify(self, posts: DataFrame) -> DataFrame:
        """Replace each post's ``text`` with the ``predicted`` polarity and its ``probability``.

        Out-of-vocabulary words are ignored. Both columns are null if the model was trained on no
        labelled posts. Tokens are joined to the model table, which grows with the vocabulary, and
        aggregated once per post.
        """
        passthrough_cols = [name for name in posts.columns if name != "text"]
        log_priors = _log_priors(self.n_posts)
        likelihoods, join = self._likelihoods
        tokens = posts.withColumn("_text", fingerprint("text")).select(
            F.struct(*passthrough_cols, "_text").alias("post"),
            F.posexplode_outer(words("text")).alias("position", "word"),
        )
        # Exact duplicates fall into one group. Count their first tokens to restore the row count.
        post_totals = (
            join(tokens, likelihoods, ["word"], "left")
            .groupBy("post")
            .agg(
                F.count_if(or_zero("position") == 0).alias("n_copies"),
                *(total(polarity).alias(polarity) for polarity in POLARITIES),
            )
            .withColumn(
                "copy_no", F.explode(F.sequence(F.lit(1).cast("long"), "n_copies"))
            )
        )
        log_weights = [
            F.col(p) / F.col("n_copies") + F.lit(log_priors.get(p)) for p in POLARITIES
        ]
        return post_totals.select(
            "post.*", *_predict_from_log_weights(log_weights)
        ).drop("_text")

    @cached_property
    def _likelihoods(self) -> tuple[DataFrame, Join]:
        by_word = self.parameters.groupBy("word").pivot("polarity", list(POLARITIES))
        likelihoods = checkpoint(by_word.max("log_likelihood"))
        return likelihoods, choose_join_strategy(likelihoods)


def cross_validate(labeled: DataFrame) -> DataFrame:
    """Compute each fold's accuracy using a model trained on the other folds.

    Words are counted only once: a fold's training counts are the overall counts minus its own.
    """
    examples = labeled.filter(is_labelled())
    word_window = Window.partitionBy("word")
    word_counts = checkpoint(
        explode_words(examples, ["fold", "polarity"])
        .groupBy("word", "fold")
        .agg(*_count_by_polarity("own_{}"))
        .withColumns(
            {
                f"uses_{p}": _sum_over_other_folds(f"own_{p}", word_window)
                for p in POLARITIES
            }
        )
        .withColumn("seen", F.count("*").over(word_window) > 1)
        .withColumn("is_first_fold", F.col("fold") == F.min("fold").over(word_window))
    )
    log_counts = word_counts.filter("seen").select(
        "word",
        "fold",
        "seen",
        *(F.log1p(f"uses_{p}").alias(f"log_uses_{p}") for p in POLARITIES),
    )
    tokens = examples.withColumn("word", F.explode_outer(words("text"))).drop("text")
    post_totals = (
        lookup_join(tokens, log_counts, ["word", "fold"], "left")
        .groupBy("post_id", "fold", "polarity")
        .agg(
            F.count("seen").alias("n_seen"),
            *(total(f"log_uses_{p}").alias(f"log_uses_{p}") for p in POLARITIES),
        )
    )
    log_weights = [
        F.col(f"log_prior_{p}")
        + F.col(f"log_uses_{p}")
        - F.col("n_seen") * F.col(f"log_all_{p}")
        for p in POLARITIES
    ]
    predicted, _ = _predict_from_log_weights(log_weights)
    return (
        lookup_join(
            post_totals, checkpoint(_fold_constants(examples, word_counts)), ["fold"]
        )
        .groupBy("fold")
        .agg(
            F.count("*").alias("n_tested"),
            F.count_if(predicted == F.col("polarity")).alias("n_correct"),
        )
        .withColumn("accuracy", F.col("n_correct") / F.col("n_tested"))
    )


def _fold_constants(examples: DataFrame, word_counts: DataFrame) -> DataFrame:
    """Compute the log prior and log denominator per fold and polarity, from the other folds."""
    word_totals = word_counts.groupBy("fold").agg(
        F.count_if("is_first_fold").alias("words_first"),
        F.count_if(~F.col("seen")).alias("words_only_here"),
        *(F.sum(f"own_{p}").alias(f"own_{p}") for p in POLARITIES),
    )
    post_counts = examples.groupBy("fold").agg(*_count_by_polarity("posts_{}"))
    all_folds = Window.partitionBy()
    n_posts = {p: _sum_over_other_folds(f"posts_{p}", all_folds) for p in POLARITIES}
    smoothed_counts = {p: F.when(n > 0, n + 1) for p, n in n_posts.items()}
    smoothed_total = F.nullifzero(sum(map(or_zero, smoothed_counts.values())))
    vocab_size = F.sum("words_first").over(all_folds) - F.col("words_only_here")
    denominators = {
        p: _sum_over_other_folds(f"own_{p}", all_folds) + vocab_size for p in POLARITIES
    }
    return (
        post_counts.join(word_totals, "fold", "left")
        .fillna(0)
        .select(
            "fold",
            *(
                F.log(smoothed_counts[p] / smoothed_total).alias(f"log_prior_{p}")
                for p in POLARITIES
            ),
            *(
                or_zero(F.log(denominators[p])).alias(f"log_all_{p}")
                for p in POLARITIES
            ),
        )
    )


def _sum_over_other_folds(count_col: str, window: Window) -> Column:
    return F.sum(count_col).over(window) - F.col(count_col)


def _count_by_polarity(alias_template: str) -> list[Column]:
    return [
        F.count_if(F.col("polarity") == p).alias(alias_template.format(p))
        for p in POLARITIES
    ]


def _log_priors(n_posts: dict[str | None, int]) -> dict[str, float]:
    smoothed_counts = {
        polarity: n + 1 for polarity, n in n_posts.items() if polarity and n
    }
    return {
        polarity: math.log(n / sum(smoothed_counts.values()))
        for polarity, n in smoothed_counts.items()
    }


def _predict_from_log_weights(log_weights: list[Column]) -> tuple[Column, Column]:
    """Return ``predicted`` and ``probability`` given each polarity's log weight (null if unseen)."""
    shifted = [weight - F.greatest(*log_weights) for weight in log_weights]
    predicted = F.coalesce(
        *(F.when(w >= -TIE_MARGIN, p) for w, p in zip(shifted, POLARITIES))
    )
    probability = F.try_divide(F.lit(1.0), sum(or_zero(F.exp(w)) for w in shifted))
    return predicted.alias("predicted"), probability.alias("probability")


def write_model(labeled: DataFrame, output: str) -> DataFrame:
    """Train a classifier, save it to the output directory and return the saved parameters."""
    NaiveBayes.train(labeled).save(output)
    return NaiveBayes.load(labeled.sparkSession, output).parameters


def naive_bayes_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on all hand-labelled posts and return its saved parameters."""
    labeled = Tables(spark, data_dir)["labeled_posts"]
    return write_model(labeled, new_scratch_dir(spark, "naive-bayes"))


def naive_bayes_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cross-validation accuracy for each fold of the hand-labelled posts."""
    return cross_validate(Tables(spark, data_dir)["labeled_posts"])

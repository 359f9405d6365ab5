"""Ridge regression on word counts, solved with the preconditioned conjugate gradient method.

Given the post-by-word count matrix X and targets y, the weights solve (X'X + penalty) w = X'y. Each
iteration multiplies one vector by X'X in a single pass over the posts. Every eigenvalue is at least
the penalty, so once the residual norm is at most tolerance * penalty, every weight is within the
tolerance. Spark's built-in solver needs several times as many passes and gives no such guarantee.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodwire.functions.measures import total
from moodwire.operators.joins import Lookup, repeated_lookup
from moodwire.storage.scratch import checkpoint, checkpoint_with_metrics

MAX_STEPS = 10_000


class ConvergenceError(ArithmeticError):
    """Raised when the solver does not converge within ``MAX_STEPS`` iterations."""


def fit_word_weights(
    word_counts: DataFrame, min_posts: int, penalty: float, tolerance: float
) -> DataFrame:
    """Return ``word``, ``n_posts`` and fitted ``weight`` for words in at least ``min_posts`` posts.

    ``word_counts`` holds the ``count`` per ``post_id`` and ``word``, plus the post's ``target``.
    """
    # Precondition by word frequency so that frequent and rare words converge at similar rates.
    vocabulary = checkpoint(
        word_counts.groupBy("word")
        .agg(
            F.count("*").alias("n_posts"),
            (F.sum("count") + penalty).alias("scale"),
            F.sum(F.col("count") * F.col("target")).cast("double").alias("residual"),
        )
        .filter(F.col("n_posts") >= min_posts)
    )
    solution = _solve(
        word_counts.drop("target"), vocabulary, penalty, tolerance * penalty
    )
    return solution.select("word", "n_posts", "weight")


def _solve(
    word_counts: DataFrame,
    vocabulary: DataFrame,
    penalty: float,
    residual_tolerance: float,
) -> DataFrame:
    """Run conjugate gradient with vectors as vocabulary columns, collecting only dot products."""
    residual, direction, matvec, scale = map(
        F.col, ("residual", "direction", "image", "scale")
    )
    state = vocabulary.withColumns(
        {"weight": F.lit(0.0), "direction": residual / scale}
    )
    with repeated_lookup(word_counts, vocabulary, ["word"]) as join_word_counts:
        for _ in range(MAX_STEPS):
            state, metrics = checkpoint_with_metrics(
                _with_matvec_product(state, join_word_counts, penalty),
                length=F.sqrt(total(residual * residual)),
                rr=total(residual * residual / scale),
                ri=total(residual * matvec / scale),
                ii=total(matvec * matvec / scale),
                di=total(direction * matvec),
            )
            if metrics["length"] <= residual_tolerance:
                return state
            # Derive the next residual's norm from these dot products to avoid an extra pass.
            alpha = metrics["rr"] / metrics["di"]
            beta = (
                metrics["rr"] - 2 * alpha * metrics["ri"] + alpha**2 * metrics["ii"]
            ) / metrics["rr"]
            state = (
                state.withColumn("weight", F.col("weight") + alpha * direction)
                .withColumn("residual", residual - alpha * matvec)
                .withColumn("direction", residual / scale + beta * direction)
                .drop("image")
            )
    raise ConvergenceError


def _with_matvec_product(
    state: DataFrame, join_word_counts: Lookup, penalty: float
) -> DataFrame:
    """Add an ``image`` column with the matrix-vector product of (X'X + penalty) and ``direction``."""
    prediction = F.sum(F.col("count") * F.col("direction")).over(
        Window.partitionBy("post_id")
    )
    joined = join_word_counts(state.select("word", "direction"))
    products = joined.select("word", (F.col("count") * prediction).alias("image"))
    # Union each word's state row with its products and aggregate: one fewer shuffle than a join.
    state_with_penalty = state.withColumn("image", penalty * F.col("direction"))
    sums = (
        F.sum(name).alias(name) for name in state_with_penalty.columns if name != "word"
    )
    return (
        state_with_penalty.unionByName(products, allowMissingColumns=True)
        .groupBy("word")
        .agg(*sums)
    )

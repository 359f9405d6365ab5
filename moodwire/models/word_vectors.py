"""Word vectors trained with Hellinger PCA (Lebret and Collobert, 2014).

Each word is represented by its distribution of context words, hashed into a fixed number of
buckets, and the distributions are projected onto their principal components. This needs only
co-occurrence counts and one small matrix, whereas Spark's Word2Vec needs the whole vocabulary in
one process.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire.functions.text import words
from moodwire.operators.columns import with_column_computed_once
from moodwire.operators.neighbours import find_nearest_neighbours
from moodwire.operators.posts import originals
from moodwire.operators.scoring import deduplicate_entries
from moodwire.sources.tables import Tables
from moodwire.storage.scratch import checkpoint

N_CONTEXTS = 512
WINDOW = 10
DIMENSIONS = 16
N_SIMILAR = 5
# Total context count at which a word's reliability reaches 0.5.
RELIABILITY_HALF_SATURATION = 100


def train_word_vectors(texts: DataFrame) -> DataFrame:
    """Return a unit ``vector`` and a ``reliability`` from 0 to 1 for each ``word`` in ``text``."""

    def build_features(batch: pa.RecordBatch) -> np.ndarray:
        """Return the square roots of each word's context probabilities, plus a column of ones."""
        context, count = (
            field.to_numpy() for field in batch["contexts"].flatten().flatten()
        )
        counts = np.zeros((len(batch), N_CONTEXTS))
        counts[batch["contexts"].value_parent_indices().to_numpy(), context] = count
        return np.c_[
            np.sqrt(counts / counts.sum(axis=1, keepdims=True)), np.ones(len(batch))
        ]

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((N_CONTEXTS + 1, N_CONTEXTS + 1))
        for batch in batches:
            weighted = build_features(batch) * batch["reliability"].to_numpy()[:, None]
            gram += weighted.T @ weighted
        indices = np.flatnonzero(np.tril(gram))
        yield pa.record_batch({"cell": indices, "value": gram.ravel()[indices]})

    def project_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = (build_features(batch)[:, :-1] - mean) @ components
            vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
            yield batch.drop_columns("contexts").append_column(
                "vector", pa.array(list(vectors))
            )

    context_counts = checkpoint(_count_contexts(texts))
    partial_grams = context_counts.mapInArrow(
        compute_partial_gram, "cell long, value double"
    ).groupBy("cell")
    mean, components = _principal_components(
        partial_grams.agg(F.sum("value").alias("value")).toArrow()
    )
    schema = "word string, reliability double, vector array<double>"
    return checkpoint(context_counts.mapInArrow(project_features, schema))


def _count_contexts(texts: DataFrame) -> DataFrame:
    """Count each word's contexts. The window includes the word itself, so it is never empty."""
    context_ids = F.transform(
        "words", lambda word: F.pmod(F.hash(word), F.lit(N_CONTEXTS))
    )
    tokenized = with_column_computed_once(
        with_column_computed_once(texts, "words", words("text")), "hashed", context_ids
    )
    start = F.greatest(F.col("position") - WINDOW, F.lit(0))
    context_window = F.slice(
        "hashed", start + 1, F.col("position") + WINDOW + 1 - start
    )
    return (
        tokenized.select("hashed", F.posexplode("words").alias("position", "word"))
        .select("word", F.explode(context_window).alias("context"))
        .groupBy("word", "context")
        .count()
        .groupBy("word")
        .agg(
            (F.sum("count") / (F.sum("count") + RELIABILITY_HALF_SATURATION)).alias(
                "reliability"
            ),
            F.collect_list(F.struct("context", "count")).alias("contexts"),
        )
    )


def _principal_components(gram_entries: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Compute the feature means and top eigenvectors from the Gram matrix's lower triangle."""
    moments = np.zeros((N_CONTEXTS + 1, N_CONTEXTS + 1))
    moments.ravel()[gram_entries["cell"].to_numpy()] = gram_entries["value"].to_numpy()
    moments /= moments[-1, -1] or 1
    mean = moments[-1, :-1]
    _, eigenvectors = np.linalg.eigh(moments[:-1, :-1] - np.outer(mean, mean), UPLO="L")
    return mean, eigenvectors[:, -DIMENSIONS:]


def find_similar_unlisted_words(
    vectors: DataFrame, entries: DataFrame, k: int = N_SIMILAR
) -> DataFrame:
    """Return each lexicon word with its ``score`` and its ``k`` nearest out-of-lexicon words.

    ``similarity`` is the cosine similarity weighted by the neighbour's reliability, so that a word
    seen once does not rank first by chance. A lexicon word absent from the corpus gets a single
    row with null neighbour columns.
    """
    lexicon_df = deduplicate_entries(entries).select("word", "score")
    weighted_vector = F.transform("vector", lambda value: value * F.col("reliability"))
    candidates = vectors.join(lexicon_df, "word", "left_anti").withColumn(
        "vector", weighted_vector
    )
    neighbours = find_nearest_neighbours(
        vectors.join(lexicon_df, "word", "left_semi"), checkpoint(candidates), k
    )
    columns = ["word", "score", "rank_no", "neighbour", "similarity"]
    return lexicon_df.join(neighbours, "word", "left").select(*columns)


def similar_mood_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the out-of-lexicon words most similar to each lexicon entry, based on posts and news."""
    tables = Tables(spark, data_dir)
    texts = originals(tables["statuses"]).select("text")
    texts = texts.union(tables["news_items"].select("description"))
    return find_similar_unlisted_words(train_word_vectors(texts), tables["lexicon"])

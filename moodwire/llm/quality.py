"""Document quality classifier: a small MLP over pooled random-indexing word vectors.

Random indexing (Sahlgren, 2005) assigns each word a sparse random *index vector*. A word's vector
is the sum of its neighbours' index vectors across the corpus, so words that occur in similar
contexts get similar vectors. This step is unsupervised and takes a single pass. Only the MLP,
which takes a document's pooled word vectors as input, is trained on labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodwire.llm import arrays
from moodwire.llm.calibration import fit_temperature, calibration_mask, softmax
from moodwire.llm.corpus import (
    select_id_and_text,
    drop_null_ids,
    lottery,
    null_to_empty,
)
from moodwire.llm.network import MlpClassifier, train_network
from moodwire.llm.sums import sum_over_texts
from moodwire.llm.words import SPLIT_KEEP_PUNCTUATION, WordSpans
from moodwire.operators.columns import named
from moodwire.settings import MIB

# Number of hash slots for word vectors. Hashing keeps model size independent of vocabulary size.
N_SLOTS = 2**15
EMBEDDING_DIM = 64
INDEX_NONZEROS = 4
# Cosine similarity thresholds for adjacent words, ranging from related to nearly identical.
SIMILARITY_THRESHOLDS = np.array([0.5, 0.9, 0.99, 0.999], np.float32)
# Feature layout: per-dimension mean, per-dimension mean absolute value, then similarity rates.
MEANS = slice(0, EMBEDDING_DIM)
SIZES = slice(EMBEDDING_DIM, 2 * EMBEDDING_DIM)
SIMILARITY_FEATURES = slice(SIZES.stop, SIZES.stop + len(SIMILARITY_THRESHOLDS))
N_FEATURES = SIMILARITY_FEATURES.stop + 2
FEATURE_SCALE = 0.06
# Smoothing prior: pooling adds this many average words to each text to stabilise very short ones.
PRIOR_WORDS = 8
BLOCK_BYTES = MIB
WORDS_AT_ONCE = 2048


@dataclass(frozen=True)
class WordVectors:
    """Unit-length word vectors and the pooled features of the corpus-average word."""

    table: np.ndarray
    average: np.ndarray

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Return each text's pooled features and their L2 distances from the corpus average.

        There are two distances: one for the means and one for the mean absolute values.
        """
        blocks = (
            self._pool(texts[rows])
            for rows in arrays.iter_text_slices(texts, BLOCK_BYTES)
        )
        return np.vstack([np.zeros((0, N_FEATURES)), *blocks])

    def _pool(self, texts: pa.Array) -> np.ndarray:
        words = WordSpans.of(texts, SPLIT_KEEP_PUNCTUATION)
        slots = _hash_to_slots(words.hashes())
        offsets = words.offsets.tolist()
        sums = np.tile(PRIOR_WORDS * self.average, (len(texts), 1))
        ones = np.ones(WORDS_AT_ONCE, np.float32)
        for row, start, end in zip(sums, offsets, offsets[1:]):
            for pos in range(start, end, WORDS_AT_ONCE):
                with_next = self.table.take(
                    slots[pos : min(pos + WORDS_AT_ONCE + 1, end)], axis=0
                )
                vectors = with_next[:WORDS_AT_ONCE]
                cosines = np.einsum("ij,ij->i", with_next[:-1], with_next[1:])
                row[MEANS] += ones[: len(vectors)] @ vectors
                row[SIZES] += ones[: len(vectors)] @ np.abs(vectors)
                row[SIMILARITY_FEATURES] += (
                    cosines >= SIMILARITY_THRESHOLDS[:, None]
                ).sum(axis=1)
        pooled = sums / (words.counts + PRIOR_WORDS)[:, None]
        distances = [
            np.linalg.norm((pooled - self.average)[:, cols], axis=1)
            for cols in (MEANS, SIZES)
        ]
        return np.column_stack([pooled, *distances])


@dataclass(frozen=True)
class QualityModel:
    """A trained classifier, small enough to serialise with each task regardless of corpus size."""

    vectors: WordVectors
    network: MlpClassifier
    temperature: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the calibrated probability that each text is high quality."""
        return softmax(
            self.network.logits(self.vectors.pool(texts)) / self.temperature
        )[:, 1]


def train_word_vectors(texts: DataFrame) -> WordVectors:
    """Train word vectors on the ``text`` column using random indexing.

    Tokenization is case-sensitive and treats runs of punctuation as words.
    """
    shape = (N_SLOTS, EMBEDDING_DIM + 1)
    sums = sum_over_texts(
        texts.select("text"),
        _accumulate_context_vectors,
        shape,
        np.float32,
        BLOCK_BYTES,
    )
    contexts = sums[:, :-1]
    counts = sums[:, -1].astype(np.float64)
    table = contexts / np.maximum(np.linalg.norm(contexts, axis=1, keepdims=True), 1)
    weights = counts / max(counts.sum(), 1)
    average = [
        weights @ table,
        weights @ np.abs(table),
        np.zeros_like(SIMILARITY_THRESHOLDS),
    ]
    return WordVectors(table, np.hstack(average))


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> QualityModel:
    """Train word vectors on all documents and the classifier on the labelled ones.

    ``labels`` uses the same id column, with 1 for high quality and 0 for low quality. Any other
    label, including null, is ignored. Conflicting labels resolve to 0, and duplicate documents
    count once. The classifier is fitted on at most ``max_examples`` documents, sampled by id.
    If there are no labelled examples, every score is 0.5.
    """
    texts = select_id_and_text(docs, id_col, text_col)
    vectors = train_word_vectors(texts)
    targets = labels.select(named(id_col).cast("long"), named(label_col).cast("int"))
    sampled_labels = (
        targets.toDF("doc_id", "label")
        .filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"))
        .join(texts, "doc_id", "left_semi")
        .orderBy(lottery("doc_id"), "doc_id")
        .limit(max_examples)
    )

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pooled = [
                row.tobytes() for row in vectors.pool(batch["text"]).astype(np.float32)
            ]
            yield batch.drop_columns("text").append_column(
                "pooled", pa.array(pooled, pa.binary())
            )

    pooled = texts.join(F.broadcast(sampled_labels), "doc_id").mapInArrow(
        extract_features, "doc_id long, label int, pooled binary"
    )
    examples = (
        pooled.groupBy("doc_id", "label").agg(F.min("pooled").alias("pooled")).toArrow()
    )
    examples = examples.sort_by("doc_id")
    features = np.frombuffer(b"".join(examples["pooled"].to_pylist()), np.float32)
    features = features.reshape(-1, N_FEATURES)
    targets = examples["label"].to_numpy()
    holdout = calibration_mask(targets)
    network = train_network(
        features[~holdout], targets[~holdout], n_classes=2, scale=FEATURE_SCALE
    )
    temperature = fit_temperature(network.logits(features[holdout]), targets[holdout])
    return QualityModel(vectors, network, temperature)


def predict_quality(model: QualityModel, text_col: str = "text") -> Column:
    """Return a column with the probability that the text is high quality.

    Null and empty texts are scored as the corpus-average word.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(texts))

    return score(null_to_empty(text_col))


def score_quality(
    docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return ``doc_id`` and ``score`` for each row with a non-null id, including duplicates.

    Scores come from :func:`predict_quality`.
    """
    score = predict_quality(model, text_col).alias("score")
    return drop_null_ids(docs, id_col).select(named(id_col).alias("doc_id"), score)


def drop_low_quality(
    docs: DataFrame,
    model: QualityModel,
    min_score: float,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep rows with a non-null id that score at least ``min_score``, preserving all columns."""
    return drop_null_ids(docs, id_col).filter(
        predict_quality(model, text_col) >= min_score
    )


def _hash_to_slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes % N_SLOTS).view(np.int64)


def _accumulate_context_vectors(sums: np.ndarray, block: pa.RecordBatch) -> None:
    """Add both neighbours' index vectors to each word's row, with its count in the last column."""
    words = WordSpans.of(block["text"], SPLIT_KEEP_PUNCTUATION)
    hashes = words.hashes()
    slots = _hash_to_slots(hashes)
    row = arrays.parent_indices(words.counts)
    slot_offsets = slots * sums.shape[1]
    same_text = row[:-1] == row[1:]
    delta = np.zeros(sums.shape, np.int32)
    delta[:, -1] = np.bincount(slots, minlength=N_SLOTS)
    # Each high byte of a word's hash selects one dimension of its index vector and the sign.
    for byte in hashes.view(np.uint8).reshape(-1, 8).T[-INDEX_NONZEROS:]:
        dimension = byte % EMBEDDING_DIM
        sign = (byte >> 7).astype(np.int32) * 2 - 1
        np.add.at(
            delta.ravel(), slot_offsets[:-1] + dimension[1:], sign[1:] * same_text
        )
        np.add.at(
            delta.ravel(), slot_offsets[1:] + dimension[:-1], sign[:-1] * same_text
        )
    sums += delta.astype(np.float32)

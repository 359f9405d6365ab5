"""Language identification using sparse multinomial logistic regression on character n-grams.

Weights are trained with FTRL-Proximal (McMahan et al., 2013), whose elastic-net penalty leaves
most of them at exactly zero. Probabilities are then calibrated with temperature scaling.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodwire.llm import arrays
from moodwire.llm.calibration import fit_temperature, calibration_mask, softmax
from moodwire.llm.corpus import drop_null_ids, lottery, to_valid_utf8
from moodwire.llm.sums import sum_over_texts
from moodwire.operators.columns import named
from moodwire.settings import MIB

UNDETERMINED = "und"
MAX_LANGUAGES = 256
MAX_NGRAM_LENGTH = 3
FEATURE_BITS = 17
N_FEATURES = 2**FEATURE_BITS
# Blocks must be small enough to pack a row index and a feature index into 32 bits.
BLOCK_BYTES = MIB // 4
# Knuth's multiplier for hashing 32-bit integers.
HASH_MULTIPLIER = np.uint32(2654435761)
EXCERPT_CHARS = (6, 80)


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL hyperparameters: learning rate (``alpha``, ``beta``), elastic-net penalties and schedule."""

    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.02
    l2: float = 0.02
    batch_size: int = 64
    min_steps: int = 200


@dataclass(frozen=True)
class CsrMatrix:
    """A matrix in compressed sparse row (CSR) format."""

    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply by the transpose of a dense matrix of shape (n_classes, n_features)."""
        class_scores = (
            arrays.segment_sum(w[self.features] * self.values, self.offsets)
            for w in weights
        )
        return np.stack(list(class_scores), axis=1)


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier, small enough to send with each task regardless of corpus size."""

    languages: Sequence[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, texts: pa.Array) -> np.ndarray:
        """Return uncalibrated logits of shape (n_texts, n_languages)."""
        blocks = (
            tf_idf(texts[rows], self.idf)
            for rows in arrays.iter_text_slices(texts, BLOCK_BYTES)
        )
        return np.vstack(
            [self.weights.T[:0], *(block.times(self.weights) for block in blocks)]
        )

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return a struct of ``lang_pred`` and ``score`` for each text."""
        label_idx = np.zeros(len(texts), np.int64)
        scores = np.zeros(len(texts))
        valid_idx = np.flatnonzero(pc.match_substring_regex(texts, r"\p{L}"))
        if self.languages:
            probs = softmax(
                self.logits(texts.take(valid_idx)).astype(np.float64) / self.temperature
            )
            label_idx[valid_idx], scores[valid_idx] = 1 + probs.argmax(
                axis=1
            ), probs.max(axis=1)
        predicted_langs = pa.array([UNDETERMINED, *self.languages]).take(label_idx)
        return pa.StructArray.from_arrays(
            [predicted_langs, pa.array(scores)], ["lang_pred", "score"]
        )


def train_language_model(
    docs: DataFrame,
    max_examples: int = 8_000,
    max_example_bytes: int = 32 * MIB,
    ftrl: FtrlConfig = FtrlConfig(),
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Train a classifier on the rows that have a language label and at least one letter of text.

    The IDF is computed over all such rows. The weights are fitted on a stratified sample of full
    texts with an equal budget per language, totalling at most ``max_examples`` distinct texts and
    about ``max_example_bytes``. If no rows qualify, the model has no languages.
    """
    rows = docs.select(named(lang_col).cast("string"), to_valid_utf8(text_col)).toDF(
        "lang", "text"
    )
    rows = rows.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    idf = _compute_idf(rows)
    sample = _balanced_sample(rows, max_examples, max_example_bytes)
    languages, labels = np.unique(sample["lang"].to_pylist(), return_inverse=True)
    texts = sample["text"].combine_chunks()
    is_calibration = calibration_mask(labels)

    # A few n-grams suffice to classify full texts, so augment with short excerpts to learn the rest.
    train_texts = texts.filter(~is_calibration)
    examples = pa.concat_arrays(
        [
            train_texts,
            _sample_excerpts(train_texts, 1),
            _sample_excerpts(train_texts, 2),
        ]
    )
    weights = _fit_weights(
        examples, np.tile(labels[~is_calibration], 3), len(languages), idf, ftrl
    )
    model = LanguageModel(languages.tolist(), idf, weights)
    temperature = fit_temperature(
        model.logits(texts.filter(is_calibration)), labels[is_calibration]
    )
    return LanguageModel(model.languages, idf, weights, temperature)


def predict_language(model: LanguageModel, text_col: str = "text") -> Column:
    """Return a struct of the most likely language (``lang_pred``) and its probability (``score``).

    Null texts and texts without letters get ``und`` with a score of 0, as does every text if the
    model has no languages. Ties are broken alphabetically.
    """

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        return model.predict(texts)

    return predict(to_valid_utf8(text_col))


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id`` and the :func:`predict_language` fields, dropping null ids but keeping duplicates."""
    predicted = predict_language(model, text_col).alias("predicted")
    rows = drop_null_ids(docs, id_col).select(named(id_col).alias("doc_id"), predicted)
    return rows.select("doc_id", "predicted.*")


def count_ngrams(texts: pa.Array) -> CsrMatrix:
    """Count the hashed character n-grams in each text after lower-casing and padding with spaces."""
    padded_texts = [f" {text} " for text in pc.utf8_lower(texts).to_pylist()]
    code_points = np.frombuffer("".join(padded_texts).encode("utf-32-le"), np.uint32)
    row_prefixes = np.arange(len(padded_texts) + 1, dtype=np.uint32) << FEATURE_BITS
    char_rows = np.repeat(row_prefixes[:-1], [len(text) for text in padded_texts])
    packed_keys = []
    hashes = np.ones(len(code_points) + 1, np.uint32)
    for offset in range(MAX_NGRAM_LENGTH):
        hashes = (hashes[:-1] ^ code_points[offset:]) * HASH_MULTIPLIER
        in_same_text = char_rows[: len(hashes)] == char_rows[offset:]
        packed_keys.append(
            (char_rows[offset:] | hashes >> (32 - FEATURE_BITS))[in_same_text]
        )
    packed_keys = np.sort(np.concatenate(packed_keys))
    run_offsets = arrays.run_offsets(packed_keys)
    packed_keys = packed_keys[run_offsets[:-1]]
    return CsrMatrix(
        packed_keys.searchsorted(row_prefixes),
        (packed_keys % N_FEATURES).astype(int),
        np.diff(run_offsets),
    )


def tf_idf(texts: pa.Array, idf: np.ndarray) -> CsrMatrix:
    """Return L2-normalised TF-IDF vectors with sublinear (logarithmic) term frequency."""
    counts = count_ngrams(texts)
    values = (1 + np.log(counts.values, dtype=np.float32)) * idf[counts.features]
    norms = np.sqrt(arrays.segment_sum(values**2, counts.offsets))
    values /= np.repeat(norms, np.diff(counts.offsets))
    return CsrMatrix(counts.offsets, counts.features, values)


def _compute_idf(rows: DataFrame) -> np.ndarray:
    def accumulate_doc_freqs(totals: np.ndarray, block: pa.RecordBatch) -> None:
        np.add.at(totals, count_ngrams(block["text"]).features, 1)
        totals[-1] += len(block)

    totals = sum_over_texts(
        rows.select("text"),
        accumulate_doc_freqs,
        (N_FEATURES + 1,),
        np.int64,
        BLOCK_BYTES,
    )
    return (1 + np.log((1 + totals[-1]) / (1 + totals[:-1]))).astype(np.float32)


def _balanced_sample(rows: DataFrame, max_examples: int, max_bytes: int) -> pa.Table:
    lang_stats = rows.groupBy("lang").agg(
        F.count("text"), F.sum(F.octet_length("text"))
    )
    lang_stats = lang_stats.take(MAX_LANGUAGES + 1)
    if len(lang_stats) > MAX_LANGUAGES:
        raise ValueError(f"a model can tell at most {MAX_LANGUAGES} languages apart")
    fractions = (
        min(max_examples / n, max_bytes / n_bytes) / len(lang_stats)
        for _, n, n_bytes in lang_stats
    )
    fraction_by_lang = F.map_from_arrays(
        F.lit([stats["lang"] for stats in lang_stats]).cast("array<string>"),
        F.lit(list(fractions)).cast("array<double>"),
    )
    sample_key = lottery("text") / fraction_by_lang[F.col("lang")]
    sampled = rows.withColumn("ticket", sample_key).filter("ticket < 1")
    return sampled.distinct().orderBy("ticket", "lang").limit(max_examples).toArrow()


def _sample_excerpts(texts: pa.Array, seed: int) -> pa.Array:
    rng = np.random.default_rng(seed)
    lengths = np.exp(rng.uniform(*np.log(EXCERPT_CHARS), len(texts))).astype(int)
    starts = rng.integers(np.maximum(pc.utf8_length(texts).to_numpy() - lengths, 0) + 1)
    excerpts = (
        text.as_py()[start : start + length]
        for text, start, length in zip(texts, starts, lengths)
    )
    return pa.array(excerpts, texts.type)


def _iter_minibatches(n_examples: int, ftrl: FtrlConfig) -> Iterator[np.ndarray]:
    """Yield shuffled minibatch indices for one epoch, or more if needed to reach ``min_steps``."""
    rng = np.random.default_rng(0)
    n_batches = -(-n_examples // ftrl.batch_size)
    for _ in range(-(-ftrl.min_steps // n_batches) if n_examples else 0):
        yield from np.array_split(rng.permutation(n_examples), n_batches)


def _fit_weights(
    texts: pa.Array,
    labels: np.ndarray,
    n_classes: int,
    idf: np.ndarray,
    ftrl: FtrlConfig,
) -> np.ndarray:
    linear_acc, sq_grad_acc = np.zeros((2, n_classes, N_FEATURES), np.float32)

    def compute_weights(features: np.ndarray | slice) -> np.ndarray:
        soft_thresholded = (
            np.clip(linear_acc[:, features], -ftrl.l1, ftrl.l1)
            - linear_acc[:, features]
        )
        return soft_thresholded / (
            (ftrl.beta + np.sqrt(sq_grad_acc[:, features])) / ftrl.alpha + ftrl.l2
        )

    for batch_idx in _iter_minibatches(len(labels), ftrl):
        batch = tf_idf(texts.take(batch_idx), idf)
        active_features, col_idx = np.unique(batch.features, return_inverse=True)
        weights = compute_weights(active_features)
        errors = softmax(CsrMatrix(batch.offsets, col_idx, batch.values).times(weights))
        errors[np.arange(len(batch_idx)), labels[batch_idx]] -= 1
        row_idx = arrays.parent_indices(np.diff(batch.offsets))
        gradient = np.stack(
            [np.bincount(col_idx, error[row_idx] * batch.values) for error in errors.T]
        )
        prev_norm = np.sqrt(sq_grad_acc[:, active_features])
        sq_grad_acc[:, active_features] += gradient**2
        linear_acc[:, active_features] += (
            gradient
            - (np.sqrt(sq_grad_acc[:, active_features]) - prev_norm)
            / ftrl.alpha
            * weights
        )
    return compute_weights(slice(None))

"""Tests for the quality classifier's held-out accuracy, and for its components on synthetic texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from moodwire.llm import quality
from moodwire.llm.corpus import read_corpus
from moodwire.llm.network import train_network
from moodwire.llm.queries import quality_scores
from tests.builders import make_df
from tests.compare import assert_same_rows
from tests.llm.samples import NON_NULL_ID_ROWS, EDGE_CASE_ROWS, documents, generate_text

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_separates_low_and_high_quality_held_out_documents(spark, sample_dir):
    labels = read_corpus(spark, sample_dir, "labels")
    held_out = (
        quality_scores(spark, sample_dir).filter("held_out").join(labels, "doc_id")
    )
    keep_rate_by_label = dict(
        held_out.groupBy("quality").agg(F.avg("predicted")).collect()
    )
    assert keep_rate_by_label[1] > 0.98 and keep_rate_by_label[0] < 0.1


def test_words_in_same_contexts_get_similar_vectors(spark):
    texts = [
        "the cat sleeps",
        "the dog sleeps",
        "a cat eats",
        "a dog eats",
        "very quickly done",
    ]
    vectors = quality.train_word_vectors(documents(spark, list(enumerate(texts))))
    # Each input is a word pair; the last similarity feature counts pairs with near-identical vectors.
    similar, dissimilar = vectors.pool(pa.array(["cat dog", "cat quickly"]))[
        :, quality.SIMILARITY_FEATURES.stop - 1
    ]
    assert similar > 0 == dissimilar


def test_chunked_pooling_matches_single_pass(monkeypatch):
    embedding_table = np.random.default_rng(0).normal(
        0, 0.125, (quality.N_SLOTS, quality.EMBEDDING_DIM)
    )
    vectors = quality.WordVectors(
        embedding_table, np.zeros(quality.SIMILARITY_FEATURES.stop)
    )
    texts = pa.array([generate_text(0, 1000), "", generate_text(1, 8)])
    expected = vectors.pool(texts)
    monkeypatch.setattr(quality, "WORDS_AT_ONCE", 7)
    assert vectors.pool(texts) == pytest.approx(expected)


def test_network_learns_nonlinear_decision_boundary():
    points = np.random.default_rng(0).uniform(-1, 1, (1500, 2))
    labels = (points.prod(axis=1) > 0).astype(int)
    network = train_network(points[:1000], labels[:1000], n_classes=2)
    assert (network.logits(points[1000:]).argmax(axis=1) == labels[1000:]).mean() > 0.95


def test_handles_edge_case_rows_and_labels(spark):
    rows = [
        (n, generate_text(n, 60).replace(" ", " " if n % 2 else " ## "))
        for n in range(100, 160)
    ]
    labels = [(n, n % 2) for n in range(100, 150)] + [
        (151, None),
        (None, 1),
        (999, 0),
        (100, 1),
    ]
    docs = documents(spark, rows + EDGE_CASE_ROWS)
    model = quality.train_quality_model(
        docs, make_df(spark, LABELS_SCHEMA, labels), max_examples=40
    )

    scores = quality.score_quality(docs, model).collect()
    assert sorted(i for i, _ in scores) == sorted(i for i, _ in rows + NON_NULL_ID_ROWS)
    assert all(0 <= score <= 1 for _, score in scores)
    assert dict(scores)[1] == pytest.approx(dict(scores)[2])
    filtered_df = quality.drop_low_quality(
        docs.filter("doc_id between 150 and 159"), model, 0.5
    )
    assert_same_rows(
        filtered_df, docs.filter("doc_id between 150 and 159 and doc_id % 2 = 1")
    )


def test_score_is_one_half_without_training_data(spark):
    model = quality.train_quality_model(
        documents(spark, []), make_df(spark, LABELS_SCHEMA, [])
    )
    assert_same_rows(
        quality.score_quality(documents(spark, [(1, "word")]), model), [(1, 0.5)]
    )
    assert quality.score_quality(documents(spark, []), model).collect() == []

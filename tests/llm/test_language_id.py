"""Tests for language identification, including held-out accuracy. The toy languages are synthetic."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from moodwire.llm.corpus import read_corpus
from moodwire.llm.language_id import (
    FtrlConfig,
    identify_languages,
    count_ngrams,
    train_language_model,
)
from moodwire.llm.queries import document_languages
from tests.compare import assert_same_rows
from tests.llm.samples import (
    DOCS_SCHEMA,
    NON_NULL_ID_ROWS,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
)

TO_GREEK = str.maketrans("aeiouy", "αειουω")


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [(n, generate_text(n, 30), "latin") for n in range(200)]
    rows += [
        (n, generate_text(n, 30).translate(TO_GREEK), "mixed") for n in range(200, 210)
    ]
    rows += [
        (300, generate_text(0, 9), None),
        (301, None, "silent"),
        (302, "42", "digits"),
        rows[0],
    ]
    return documents(spark, rows, f"{DOCS_SCHEMA}, lang string")


def test_held_out_predictions_are_accurate_and_calibrated(spark, sample_dir):
    predictions = document_languages(spark, sample_dir).join(
        read_corpus(spark, sample_dir), "doc_id"
    )
    is_correct = (F.col("lang") == F.col("lang_pred")).cast("int")
    accuracy, confidence = (
        predictions.filter("held_out").agg(F.avg(is_correct), F.avg("score")).first()
    )
    assert accuracy > 0.98 and confidence == pytest.approx(accuracy, abs=0.04)


def test_ngrams_are_counted_within_each_text():
    texts = ["Banana", "", "añ🙂a"]
    counts = count_ngrams(pa.array(texts))
    for text, actual in zip(texts, np.split(counts.values, counts.offsets[1:-1])):
        padded = f" {text.lower()} "
        expected = Counter(
            padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1)
        )
        assert sorted(actual) == sorted(expected.values())


def test_small_sample_includes_rare_language_and_is_independent_of_partitioning(
    labelled,
):
    model = train_language_model(labelled, max_examples=20)
    predicted = model.predict(pa.array(["kalo mine", "kαlο mιnε"])).field("lang_pred")
    assert predicted.to_pylist() == model.languages == ["latin", "mixed"]
    single_partition_model = train_language_model(labelled.coalesce(1), max_examples=20)
    assert np.array_equal(single_partition_model.weights, model.weights)


def test_stronger_l1_penalty_gives_sparser_weights(labelled):
    low_l1_model, high_l1_model = (
        train_language_model(labelled, ftrl=FtrlConfig(l1=l1)) for l1 in (0.001, 3)
    )
    assert (
        0
        < np.count_nonzero(high_l1_model.weights)
        < np.count_nonzero(low_l1_model.weights) / 4
    )


def test_handles_edge_case_rows(spark, labelled):
    model = train_language_model(labelled)
    result = identify_languages(documents(spark, EDGE_CASE_ROWS), model).collect()
    assert sorted(row.doc_id for row in result) == sorted(
        i for i, _ in NON_NULL_ID_ROWS
    )
    assert {row[::2] for row in result if row.lang_pred == "und"} == {
        (1, 0),
        (2, 0),
        (3, 0),
    }
    assert {row.lang_pred for row in result if row.doc_id in (5, 6, 7)} == {"latin"}


def test_predicts_undetermined_without_training_data(spark, labelled):
    model = train_language_model(labelled.limit(0))
    assert_same_rows(
        identify_languages(documents(spark, [(1, "word")]), model), [(1, "und", 0.0)]
    )
    assert identify_languages(documents(spark, []), model).collect() == []

"""Tests for the array, word, calibration and running-sum helpers against plain Python."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from moodwire.llm import arrays
from moodwire.llm.calibration import fit_temperature, softmax
from moodwire.llm.sums import assign_range_buckets, add_running_sums
from moodwire.llm.words import WordSpans

fast_settings = settings(max_examples=60, deadline=None, database=None)


@fast_settings
@given(st.lists(st.text("ab\0é\xa0\x1c \t\n\v", max_size=40)))
def test_words_split_only_on_ascii_whitespace_and_hash_without_collisions(texts):
    words = WordSpans.of(pa.array(["before", *texts])[1:])
    expected = [word for text in texts for word in text.encode().split()]
    assert [
        words.data[start:end].tobytes() for start, end in zip(words.starts, words.ends)
    ] == expected
    assert words.counts.tolist() == [len(text.encode().split()) for text in texts]
    hashes = words.hashes().tolist()
    assert len(set(expected)) == len(set(hashes)) == len(set(zip(expected, hashes)))


@fast_settings
@given(st.lists(st.lists(st.integers(0, 2**64 - 1), min_size=1), min_size=1))
def test_integer_packing_round_trips_with_mixed_widths(items):
    rows = [
        arrays.pack_integers(np.array(i, np.uint64), np.array([0, len(i)]))
        for i in items
    ]
    unpacked = arrays.unpack_integers(
        pa.chunked_array(rows), np.array(list(map(len, items)))
    )
    assert unpacked.tolist() == [value for item in items for value in item]


def test_text_blocks_are_bounded_and_never_split_a_text():
    texts = ["a" * 100] * 50 + ["b" * 5000] + [""] * 100
    blocks = list(arrays.iter_text_blocks([pa.record_batch({"text": texts})], 1000))
    assert [text for block in blocks for text in block["text"].to_pylist()] == texts
    assert max(map(len, blocks)) <= 1 + 1000 // arrays.ROW_OVERHEAD_BYTES


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, (5000, 3))
    labels = (rng.random((5000, 1)) > softmax(logits).cumsum(axis=1)).sum(axis=1)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)
    assert fit_temperature(logits[:0], labels[:0]) == 1


def test_running_sum_splits_skewed_key_into_range_buckets(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    bucketed_df = assign_range_buckets(
        spark.range(4000).withColumn("key", F.col("id") < 3), "key", ["id"]
    )
    result = add_running_sums(bucketed_df, "key", ["id"], n=F.lit(1)).collect()
    assert all(row.n == (row.id + 1 if row.key else row.id - 2) for row in result)
    assert len({row.stretch for row in result}) > 4

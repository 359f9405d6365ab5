"""Tests that sequence packing round-trips exactly to the token ids from the tokenizers library."""

from __future__ import annotations

import math
import random
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from moodwire.llm import packing
from moodwire.llm.queries import TOKENIZER
from moodwire.llm.tokenizer import load_encoder, resolve_tokenizer_path
from tests.compare import assert_same_rows
from tests.llm.samples import NON_NULL_ID_ROWS, EDGE_CASE_ROWS, documents, generate_text

fragments = st.sampled_from(
    [" ", "  ", "\n", "'s", "'LL", "<|endoftext|>", "\xa0", "12", "word"]
)
letters = st.text(st.characters(max_codepoint=0x7FF), max_size=5)
any_text = st.lists(fragments | letters).map("".join)


@pytest.fixture(scope="module")
def path() -> str:
    return resolve_tokenizer_path(TOKENIZER)


@pytest.fixture(scope="module", params=[TOKENIZER, "word_bpe_49k.json"])
def encoders(request) -> tuple:
    tokenizer_json = Path(resolve_tokenizer_path(request.param)).read_text(
        encoding="utf-8"
    )
    return load_encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(max_examples=200, deadline=None, database=None)
@given(text=any_text)
def test_encoder_matches_tokenizers_library(encoders, text):
    encode, tokenizer = encoders
    assert encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_encoder_handles_very_long_whitespace_run(path):
    ids = load_encoder(Path(path).read_text(encoding="utf-8"))(" " * 1_100_000 + "x")
    assert len(ids) == 1_100_000


@pytest.mark.parametrize(
    ("sizes", "n_windows", "loads"),
    [
        ([8, 7, 6, 5, 4], 2, [14, 16]),
        ([8, 7, 6, 5, 4], 3, [8, 11, 11]),
        ([3, 3], 4, [3, 3]),
    ],
)
def test_largest_differencing_matches_hand_computed_partitions(sizes, n_windows, loads):
    windows = packing.largest_differencing(sizes, n_windows)
    assert sorted(sum(sizes[i] for i in members) for _, members in windows) == loads


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.integers(1, 50), max_size=60), st.sampled_from([0, 0.05, 0.9]))
def test_windows_contain_every_token_once_within_capacity_and_padding_limits(
    lengths, max_padding
):
    windows = packing.plan_windows(lengths, 16, max_padding)
    packed_tokens = [
        (doc, start + n) for w in windows for size, doc, start in w for n in range(size)
    ]
    assert sorted(packed_tokens) == [
        (doc, n) for doc, length in enumerate(lengths) for n in range(length)
    ]
    assert all(0 < sum(piece.length for piece in window) <= 16 for window in windows)
    assert len(windows) <= max(
        math.ceil(sum(lengths) / 16), sum(lengths) / (1 - max_padding) / 16
    )


def test_adds_windows_before_splitting_documents():
    assert [len(window) for window in packing.plan_windows([6] * 5, 10, 0.5)] == [1] * 5
    assert len(packing.plan_windows([6] * 5, 10, 0)) == 3


def test_sequences_round_trip_all_documents_including_edge_cases(spark, path):
    rng = random.Random(0)
    tokenizer = Tokenizer.from_file(path)
    rows = [(n, generate_text(n, rng.randrange(300))) for n in range(100, 400)]
    docs = documents(spark, rows + EDGE_CASE_ROWS)
    packed = packing.pack_documents(
        docs, path, end_id=1, capacity=512, pool_bytes=1_000_000
    )
    assembled = packing.assemble_sequences(packed, pad_id=0, capacity=512)
    sequences = {row.sequence_id: row for row in assembled.collect()}

    reconstructed = {}
    for piece in sorted(packed.drop("ids").collect()):
        ids = np.frombuffer(sequences[piece.sequence_id].ids, "<u4")
        assert len(reconstructed.setdefault(piece.doc_id, [])) == piece.start
        reconstructed[piece.doc_id] += ids[
            piece.offset : piece.offset + piece.length
        ].tolist()
    assert reconstructed == {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for doc_id, text in rows + NON_NULL_ID_ROWS
    }
    n_tokens = sum(row.n_tokens for row in sequences.values())
    assert (
        n_tokens == sum(map(len, reconstructed.values())) >= 0.99 * 512 * len(sequences)
    )


@pytest.mark.parametrize(
    ("n_docs", "ids"), [(0, None), (2, [7, 7]), (3, [7, 7, 7, 9, 9, 9, 9, 9])]
)
def test_sequence_is_padded_unless_length_is_power_of_two(spark, path, n_docs, ids):
    docs = documents(spark, [(n, None) for n in range(n_docs)])
    packed = packing.pack_documents(docs, path, end_id=7, capacity=8)
    expected = [(np.array(ids, "<u4").tobytes(),)] if ids else []
    assert_same_rows(packing.assemble_sequences(packed, 9, 8).select("ids"), expected)

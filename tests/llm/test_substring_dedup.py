"""Test substring deduplication against a brute-force index of all word windows."""

from __future__ import annotations

import random

import pytest

from moodwire.llm import substring_dedup
from moodwire.llm.substring_dedup import remove_repeated_passages, shared_paths
from tests.builders import make_df
from tests.compare import assert_same_rows
from tests.llm.samples import (
    DOCS_SCHEMA,
    NON_NULL_ID_ROWS,
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    assign_shuffled_ids,
    generate_text,
)


def assert_matches_brute_force(result_df, rows: list, window: int) -> None:
    first_doc_ids, expected = {}, []
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        words, removed = (text or "").split(), set()
        for pos in range(len(words) - window + 1):
            if (
                first_doc_ids.setdefault(tuple(words[pos : pos + window]), doc_id)
                < doc_id
            ):
                removed.update(range(pos, pos + window))
        kept_words = [word for pos, word in enumerate(words) if pos not in removed]
        expected.append((doc_id, len(words), len(removed), kept_words, sorted(removed)))
    actual = [
        (
            doc_id,
            n_words,
            n_removed,
            text.split(),
            [pos for span in spans for pos in range(*span)],
        )
        for doc_id, text, n_words, n_removed, spans in result_df.collect()
    ]
    assert sorted(actual) == expected


@pytest.mark.parametrize("window", [2, 7])
def test_handles_graph_with_many_branches_and_cycles(spark, monkeypatch, window):
    monkeypatch.setattr(substring_dedup, "BLOCK_BYTES", 1500)
    rng = random.Random(window)
    texts = [" ".join(rng.choices("abc", k=rng.randrange(40))) for _ in range(120)]
    rows = assign_shuffled_ids([*texts, "a " * 30, "a " * 50, "a b " * 20, "b a " * 9])
    assert_matches_brute_force(
        remove_repeated_passages(documents(spark, rows), window), rows, window
    )


@pytest.mark.parametrize("bits", [18, 40])
def test_handles_overlapping_quotes_and_near_duplicates_despite_hash_collisions(
    spark, monkeypatch, bits
):
    monkeypatch.setattr(substring_dedup, "FINGERPRINT_BITS", bits)
    source = generate_text(0, 300)
    quotes = [" ".join(source.split()[7 * n : 8 * n + 11]) for n in range(30)]
    texts = [
        f"{generate_text(n + 1, 500)}\n{quote}\t x {quote}"
        for n, quote in enumerate(quotes)
    ]
    rows = assign_shuffled_ids(
        [source, *texts, *(replace_random_words(texts[0], n, 4) for n in range(10))]
    )
    assert_matches_brute_force(
        remove_repeated_passages(documents(spark, rows)), rows, 13
    )


def test_compacts_paths_between_branching_nodes(spark):
    rows = [(1, "p a b c d e f g q"), (2, "a b c d e f g r"), (3, "s t e f g")]
    paths_df = shared_paths(make_df(spark, DOCS_SCHEMA, rows).coalesce(1), window=3)
    assert_same_rows(paths_df, [(1, 1, 7), (2, 0, 6), (1, 5, 8), (2, 4, 7), (3, 2, 5)])


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [(1, "a b c"), (2, " one\n\na  b\tc two\nA b c "), (3, "é a b c")]
    result_df = remove_repeated_passages(documents(spark, rows), window=3)
    assert_same_rows(
        result_df["doc_id", "text"], [rows[0], (2, " one\n\ntwo\nA b c "), (3, "é ")]
    )


def test_handles_edge_cases_and_empty_input(spark):
    assert_matches_brute_force(
        remove_repeated_passages(documents(spark, EDGE_CASE_ROWS)), NON_NULL_ID_ROWS, 13
    )
    assert remove_repeated_passages(documents(spark, [])).collect() == []

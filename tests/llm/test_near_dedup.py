"""Tests for near-duplicate clustering against a brute-force all-pairs comparison."""

from __future__ import annotations

from fractions import Fraction
from itertools import combinations

import pytest

from moodwire.llm.chosen_path import TASK_NODE_ROWS, ForestConfig
from moodwire.llm.linking import TILE_BYTES, smallest_roots
from moodwire.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from moodwire.llm.rare_shingles import MAX_DOC_FREQUENCY, find_link_candidates
from tests.builders import make_df
from tests.compare import assert_same_rows
from tests.llm.samples import (
    NON_NULL_ID_ROWS,
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    assign_shuffled_ids,
    generate_text,
)


def brute_force_near_dedup(rows: list, width: int) -> list[tuple]:
    shingle_sets = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - width + 1, bool(words)))
        shingle_sets[doc_id] = {tuple(words[start : start + width]) for start in starts}
    clusters = {doc_id: {doc_id} for doc_id in shingle_sets}
    for (a, left), (b, right) in combinations(shingle_sets.items(), 2):
        n_common = len(left & right)
        if n_common and 5 * n_common >= 4 * (len(left) + len(right) - n_common):
            merged = clusters[a] | clusters[b]
            clusters.update(dict.fromkeys(merged, merged))
    return [
        (i, len(shingle_sets[i]), min(clusters[i]), i == min(clusters[i]))
        for i, _ in rows
    ]


def make_token_sequence(prefix: str, start: int, stop: int) -> str:
    return " ".join(f"{prefix}-{n}" for n in range(start, stop))


def test_links_pairs_at_jaccard_threshold_but_not_just_below(spark):
    pairs = [
        (
            make_token_sequence(f"p{n}", 0, 101),
            make_token_sequence(f"p{n}", 0, 80 + n % 2),
        )
        for n in range(200)
    ]
    rows = assign_shuffled_ids([text for pair in pairs for text in pair])
    expected = brute_force_near_dedup(rows, 2)
    assert sum(not is_kept for *_, is_kept in expected) == 100
    assert_same_rows(
        find_near_duplicates(documents(spark, rows), shingle_words=2), expected
    )


@pytest.mark.parametrize(
    "limits", [{}, {TASK_NODE_ROWS.name: 20, TILE_BYTES.name: 30_000}]
)
def test_dense_clusters_chains_and_templates_match_brute_force_regardless_of_task_limits(
    spark, configure, limits
):
    configure(limits)
    dense_cluster = [
        replace_random_words(generate_text(0, 200), n, n % 6) for n in range(150)
    ]
    chain = [make_token_sequence("chain", 5 * n, 5 * n + 100) for n in range(60)]
    templated = [
        f"{generate_text(1, 100)} {generate_text(n, n % 30)}" for n in range(100, 180)
    ]
    rows = assign_shuffled_ids(
        [
            *dense_cluster,
            *chain,
            *templated,
            *(generate_text(n, 50) for n in range(200, 260)),
        ]
    )
    assert_same_rows(
        find_near_duplicates(documents(spark, rows)), brute_force_near_dedup(rows, 5)
    )


def test_links_all_near_duplicates_among_documents_sharing_a_template(spark, configure):
    configure({TILE_BYTES.name: 100_000})
    templated = [
        f"{generate_text(1, 250)} {generate_text(n, 50)}" for n in range(100, 300)
    ]
    rare_variants = [
        replace_random_words(text, n, 1 + n % 9)
        for n, text in enumerate(templated[:40])
    ]
    frequent_variants = [
        replace_random_words(templated[50 + n % 2], n, 1)
        for n in range(3 * MAX_DOC_FREQUENCY)
    ]
    rows = assign_shuffled_ids([*templated, *rare_variants, *frequent_variants])
    rows += rows[:5]
    assert_same_rows(
        find_near_duplicates(documents(spark, rows)), brute_force_near_dedup(rows, 5)
    )


def test_rare_shingle_filter_prunes_template_matches_but_keeps_pairs_at_threshold(
    spark,
):
    def make_shingles(block_id: int, count: int) -> list[int]:
        return list(range(1000 * block_id, 1000 * block_id + count))

    template = make_shingles(0, 70)
    shingle_sets = {n: template + make_shingles(n, 20) for n in range(10, 200)}
    # Docs 1 and 2 share 80 of 100 shingles, 3 and 4 only 79 of 101, and 5 has just one rare shingle.
    shingle_sets |= {
        n: template + make_shingles(500, 10) + make_shingles(n, 10) for n in (1, 2)
    }
    shingle_sets |= {
        n: template + make_shingles(501, 9) + make_shingles(n, 11) for n in (3, 4)
    }
    shingle_sets[5] = template + make_shingles(5, 1)
    shingles_df = make_df(
        spark, "doc_id bigint, shingles array<bigint>", list(shingle_sets.items())
    )
    candidates = find_link_candidates(shingles_df, Fraction(4, 5))
    assert_same_rows(candidates.pairs, [(1, 2)])
    assert_same_rows(candidates.unsettled, [(5,)])


def test_connected_components_merge_across_tiles(spark, configure):
    configure({TILE_BYTES.name: 200})
    edges = make_df(spark, "a bigint, b bigint", [(n + 2, n) for n in range(30)])
    assert_same_rows(smallest_roots(edges), [(n, n % 2) for n in range(32)])


def test_higher_recall_uses_more_trees_and_lower_sketch_threshold():
    low_recall = ForestConfig(0.8, recall=0.9)
    high_recall = ForestConfig(0.8, recall=0.9999)
    assert (
        low_recall.n_trees < high_recall.n_trees
        and low_recall.min_agreement > high_recall.min_agreement
    )
    assert (ForestConfig(1, 0.999).n_trees, ForestConfig(1, 0.999).min_agreement) == (
        1,
        128,
    )
    with pytest.raises(ValueError):
        ForestConfig(0.8, recall=1)


def test_handles_edge_case_rows(spark):
    short_rows = [(10, "One two"), (11, "one\nTWO"), (12, "one"), (13, "ÜNÏ 🙂")]
    expected = brute_force_near_dedup(NON_NULL_ID_ROWS + short_rows, 5)
    assert_same_rows(
        find_near_duplicates(documents(spark, EDGE_CASE_ROWS + short_rows)), expected
    )


def test_empty_input_preserves_columns(spark):
    empty_df = documents(spark, [])
    result = drop_near_duplicates(empty_df)
    assert result.columns == empty_df.columns and result.collect() == []

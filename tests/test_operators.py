"""Test join, time-series and graph operators against brute force on random and skewed data."""

from __future__ import annotations

import random
from collections import Counter
from datetime import timedelta
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from moodwire.operators import cooccurrence
from moodwire.operators.cooccurrence import CooccurrenceRule, build_spanning_edges
from moodwire.operators.graph import connected_components, find_forest_roots
from moodwire.operators.joins import fits_broadcast, salted_join
from moodwire.operators.neighbours import find_nearest_neighbours
from moodwire.operators.timeline import as_of_join, merge_sessions, with_running_totals
from moodwire.settings import MAX_BROADCAST_BYTES
from tests.builders import at, make_df
from tests.compare import assert_same_rows

BASKETS_SCHEMA = "basket bigint, items array<string>, weight bigint"


def find_connected_components(edges) -> set[frozenset]:
    """Return the connected components of an edge list as sets of nodes."""
    components: set[frozenset] = set()
    for edge in edges:
        overlapping = {component for component in components if component & set(edge)}
        components = components - overlapping | {frozenset(edge).union(*overlapping)}
    return components


def test_fits_broadcast_uses_byte_size_not_row_count(spark, configure):
    configure({MAX_BROADCAST_BYTES.name: 1000})
    assert fits_broadcast(
        make_df(spark, "words array<string>", [(["a"],), (None,)] * 5)
    )
    assert not fits_broadcast(make_df(spark, "words array<string>", [(["a" * 1000],)]))


@pytest.mark.parametrize(
    ("is_hot", "others"),
    [("id % 3 = 0", []), ("id < 30000", ["id"])],
    ids=["copies_in_every_partition", "different_rows_in_one_partition"],
)
def test_salted_join_spreads_hot_key_across_partitions(
    spark, configure, is_hot, others
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
            "spark.sql.shuffle.partitions": 32,
        }
    )
    key = F.when(F.expr(is_hot), 0).otherwise(F.col("id")).alias("key")
    skewed_df = spark.range(0, 90_000, numPartitions=3 if others else 16).select(
        key, *others
    )
    joined_df = salted_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])

    partition_sizes = dict(joined_df.groupBy(F.spark_partition_id()).count().collect())
    assert (
        sum(partition_sizes.values()) == 90_000
        and max(partition_sizes.values()) < 90_000 / 8
    )
    assert joined_df.filter("count = 30000").count() == 30_000


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    left = make_df(spark, "key int", list(zip([1] * 9 + [None] * 3 + [2, 3] + [4] * 3)))
    right = make_df(
        spark, "key int, name string", [(1, "a"), (1, "b"), (2, "c"), (None, "d")]
    )
    assert_same_rows(
        salted_join(left, right, ["key"], how), left.join(right, "key", how)
    )
    with pytest.raises(TypeError):
        salted_join(
            left, right.withColumn("key", F.col("key").cast("bigint")), ["key"], how
        )


def test_running_totals_carry_across_buckets(spark):
    rng = random.Random(0)
    rows = [
        (
            rng.choice("ab"),
            at(minutes=20 * rng.randrange(30)),
            rng.choice([None, -3, 1, 4]),
        )
        for _ in range(80)
    ]
    expected = [
        (key, time, n, sum(m or 0 for k, t, m in rows if k == key and t <= time))
        for key, time, n in rows
    ]
    df = make_df(spark, "key string, time timestamp, n bigint", rows)
    assert_same_rows(
        with_running_totals(df, ["key"], "time", {"so_far": "n"}), expected
    )


@pytest.mark.parametrize("within", [timedelta(minutes=20), timedelta(minutes=140)])
def test_as_of_join_matches_latest_event_within_tolerance(spark, within):
    rng = random.Random(0)
    rows = [(rng.choice("abc"), at(minutes=20 * rng.randrange(60))) for _ in range(150)]
    events = list(
        {(rng.choice("ab"), at(minutes=20 * rng.randrange(60))) for _ in range(14)}
    )
    expected = [
        (
            key,
            now,
            max(
                (t for k, t in events if k == key and t <= now <= t + within),
                default=None,
            ),
        )
        for key, now in rows
    ]
    left = make_df(spark, "k string, now timestamp", rows)
    right = make_df(spark, "k string, t timestamp", events)
    assert_same_rows(as_of_join(left, right, "k", "now", "t", within), expected)


def test_nested_interval_does_not_end_session(spark):
    minutes = [(0, 200), (10, 20), (230, 230), (261, 270)]
    intervals = [(1, at(minutes=start), at(minutes=end), 1) for start, end in minutes]
    df = make_df(
        spark, "key int, first_at timestamp, last_at timestamp, n bigint", intervals
    )
    expected = [(1, at(), at(minutes=230), 3), intervals[-1]]
    assert_same_rows(merge_sessions(df, "key", timedelta(minutes=30)), expected)


def test_find_forest_roots_handles_deep_chain_and_high_fanout(spark):
    edges = [(n + 1, n) for n in range(300)] + [(n, 1000) for n in range(1001, 1200)]
    expected = [(n, 0, n) for n in range(1, 301)] + [
        (n, 1000, 1) for n in range(1001, 1200)
    ]
    assert_same_rows(
        find_forest_roots(make_df(spark, "node bigint, parent bigint", edges)), expected
    )


def test_connected_components_handles_long_path_star_and_single_edge(spark):
    edges = [*pairwise(range(100)), *((200, n) for n in range(201, 260)), (300, 301)]
    components_df = connected_components(make_df(spark, "a int, b int", edges))
    actual = components_df.groupBy("component").agg(F.collect_set("node")).collect()
    assert {frozenset(nodes) for _, nodes in actual} == find_connected_components(edges)


@pytest.mark.parametrize("max_narrow", [0, 3, 100])
def test_spanning_edges_give_same_components_as_all_pairs(spark, max_narrow):
    rng = random.Random(0)
    baskets = [
        (
            [f"{group}-{n}" for n in rng.sample(range(9), size)],
            rng.choice([1, 1, 1, 1, 2]),
        )
        for group in range(60)
        for size in rng.choices([1, 1, 1, 2, 2, 3, 5, 7], k=rng.randrange(3, 14))
    ]
    expanded = [items for items, weight in baskets for _ in range(weight)]
    item_counts = Counter(item for items in expanded for item in items)
    pair_counts = Counter(
        pair for items in expanded for pair in combinations(sorted(items), 2)
    )
    expected = {
        (a, b)
        for (a, b), n in pair_counts.items()
        if n >= 2 and 3 * n >= item_counts[a] + item_counts[b] - n
    }

    df = make_df(
        spark, BASKETS_SCHEMA, [(i, *basket) for i, basket in enumerate(baskets)]
    )
    edges = build_spanning_edges(
        df, CooccurrenceRule(2, one_in=3, max_narrow=max_narrow)
    ).collect()
    assert {tuple(sorted(edge)) for edge in edges} <= expected
    assert find_connected_components(edges) == find_connected_components(expected)


def test_large_baskets_avoid_pair_explosion(spark, monkeypatch):
    common = [f"c{n}" for n in range(2000)]
    spam = [f"s{n}" for n in range(2000)]
    baskets = [
        (common, 1),
        (spam, 500),
        (common[:2], 1),
        *(([item], 1) for item in common),
    ]
    baskets += [([item], 1) for item in spam]
    row_counts = []

    def salted_join_spy(*args):
        joined_df = salted_join(*args)
        row_counts.append(joined_df.count())
        return joined_df

    monkeypatch.setattr(cooccurrence, "salted_join", salted_join_spy)
    df = make_df(
        spark, BASKETS_SCHEMA, [(i, *basket) for i, basket in enumerate(baskets)]
    )
    edges = build_spanning_edges(
        df, CooccurrenceRule(min_shared=2, one_in=10)
    ).collect()
    assert find_connected_components(edges) == {frozenset(spam), frozenset(common[:2])}
    assert sum(row_counts) < 3000


def test_overlapping_large_baskets_need_few_candidate_pairs(spark, monkeypatch):
    rng = random.Random(0)
    pools = [range(3000)] * 16 + [range(3000, 5000)] * 4
    baskets = [[f"t{n}" for n in rng.sample(pool, 1000)] for pool in pools]
    incidence = np.zeros((5000, 20), np.float32)
    for i, basket in enumerate(baskets):
        incidence[[int(tag[1:]) for tag in basket], i] = 1
    adjacency = np.triu(incidence @ incidence.T >= 2, 1)
    nodes = np.flatnonzero(adjacency.any(axis=0) | adjacency.any(axis=1))
    row_counts = []

    def make_spy(make_pairs):
        def spy(members_df):
            pairs_df = make_pairs(members_df)
            row_counts.append(pairs_df.count())
            return pairs_df

        return spy

    for name in ("_trial_pairs", "_pairs_across_camps"):
        monkeypatch.setattr(cooccurrence, name, make_spy(getattr(cooccurrence, name)))
    df = make_df(
        spark, BASKETS_SCHEMA, [(i, basket, 1) for i, basket in enumerate(baskets)]
    )
    components_df = connected_components(
        build_spanning_edges(df, CooccurrenceRule(min_shared=2, one_in=10))
    )
    actual = components_df.groupBy("component").agg(F.collect_set("node")).collect()
    expected = [
        {f"t{n}" for n in group}
        for group in (nodes[nodes < 3000], nodes[nodes >= 3000])
    ]
    assert {frozenset(tags) for _, tags in actual} == set(map(frozenset, expected))
    assert sum(row_counts) < 500_000


@pytest.mark.parametrize(
    ("bucket_rows", "k", "min_recall"),
    [(256, 5, 1), (8, 5, 0.9), (1, 260, 0.5)],
    ids=["all_buckets", "some_buckets", "second_search"],
)
def test_knn_returns_k_neighbours_per_query_and_meets_min_recall(
    spark, bucket_rows, k, min_recall
):
    vectors = np.random.default_rng(0).normal(size=(4100, 16))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    rows = [(str(i), vector.tolist()) for i, vector in enumerate(vectors)]
    exact_top_k = 100 + np.argsort(-vectors[:100] @ vectors[100:].T)[:, :k]

    schema = "word string, vector array<double>"
    queries = make_df(spark, schema, rows[:100])
    candidates = make_df(spark, schema, rows[100:])
    actual = find_nearest_neighbours(queries, candidates, k, bucket_rows).collect()
    assert (
        len({(row.word, row.neighbour) for row in actual})
        == len(actual)
        == exact_top_k.size
    )
    assert (
        np.mean([int(row.neighbour) in exact_top_k[int(row.word)] for row in actual])
        >= min_recall
    )

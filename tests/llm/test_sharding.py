"""Tests for shard assignment against sequential longest-processing-time (LPT) scheduling."""

from __future__ import annotations

import random
import zlib
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from moodwire.llm import sharding
from moodwire.llm.sharding import (
    assign_shards,
    schedule_groups,
    assign_to_least_loaded,
    write_shards,
)
from tests.builders import make_df
from tests.compare import assert_same_rows
from tests.llm.samples import (
    NON_NULL_ID_ROWS,
    EDGE_CASE_ROWS,
    documents,
    assign_shuffled_ids,
)


def assert_well_formed(slots: list, rows: list) -> Counter:
    texts = {doc_id: (text or "").encode() for doc_id, text in rows}
    expected = [(i, len(texts[i]) + 1, zlib.crc32(texts[i])) for i, _ in rows]
    assert_same_rows([slot[:3] for slot in slots], expected)
    assert len({(texts[slot.doc_id], slot.shard) for slot in slots}) == len(
        set(texts.values())
    )
    counts = Counter(slot.shard for slot in slots)
    loads = Counter()
    assert {slot[3:] for slot in slots} == {
        (s, n) for s in counts for n in range(counts[s])
    }
    for slot in slots:
        loads[slot.shard] += slot.size
    return loads


def test_assigns_each_size_to_least_loaded_shard():
    assert assign_to_least_loaded([5, 4, 3, 3, 1], [0, 0, 2]) == [0, 1, 2, 1, 0]
    assert assign_to_least_loaded([1, 1], [0, 0, 0], first=2) == [2, 0]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.integers(1, 40), st.integers(0, 300), st.lists(st.integers(0, 500), min_size=1)
)
def test_allocate_equal_sizes_matches_sequential_assignment(size, count, loads):
    expected_counts = Counter(assign_to_least_loaded([size] * count, loads))
    assert sharding.allocate_equal_sizes(size, count, loads) == [
        expected_counts[s] for s in range(len(loads))
    ]


def test_skewed_group_sizes_give_same_loads_as_sequential_lpt(spark, configure):
    rng = random.Random(0)
    sizes = rng.sample(range(10**6, 3 * 10**6), 200) + rng.choices([1, 2, 7], k=30_000)
    rows = [(n.to_bytes(4), size) for n, size in enumerate(sizes)]
    groups = make_df(spark, "group binary, load bigint", rows)
    assignments = schedule_groups(groups, 4).collect()

    loads, expected_loads = [0] * 4, [0] * 4
    for row in assignments:
        loads[row.shard] += row.load
    for size in sorted(sizes, reverse=True):
        expected_loads[expected_loads.index(min(expected_loads))] += size
    assert loads == expected_loads
    assert sorted(row[:2] for row in assignments) == rows

    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    assert sorted(schedule_groups(groups.repartition(5), 4).collect()) == sorted(
        assignments
    )


@pytest.mark.parametrize("n_copies", [2, 1500])
def test_parallel_scheduling_balances_nearly_as_well_as_sequential_lpt(
    spark, configure, n_copies
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    rng = random.Random(0)
    texts = [str(n) + "é" * int(rng.lognormvariate(4, 1.5)) for n in range(3000)]
    rows = assign_shuffled_ids(texts + ["copy " * 100] * n_copies)
    loads = assert_well_formed(assign_shards(documents(spark, rows), 4).collect(), rows)

    expected_loads = [0] * 4
    text_counts = Counter(text for _, text in rows)
    for size in sorted(
        (n * (len(text.encode()) + 1) for text, n in text_counts.items()), reverse=True
    ):
        expected_loads[expected_loads.index(min(expected_loads))] += size
    assert sorted(loads.values()) == pytest.approx(sorted(expected_loads), rel=0.001)


def test_groups_by_custom_column_and_writes_shards(spark, output):
    rows = [(n, "x" * n, None if n % 5 == 0 else n % 5) for n in range(50)]
    docs = documents(spark, rows, "doc_id bigint, text string, site int")
    slots = assign_shards(docs, 3, group_col="site")
    write_shards(docs, slots, output)
    output_df = spark.read.parquet(output)
    assert_same_rows(
        output_df["row.doc_id", "shard", "slot"], slots["doc_id", "shard", "slot"]
    )
    assert output_df["row.site", "shard"].distinct().count() == 5


def test_handles_edge_case_rows_and_empty_input(spark):
    assert_well_formed(
        assign_shards(documents(spark, EDGE_CASE_ROWS), 16).collect(), NON_NULL_ID_ROWS
    )
    assert assign_shards(documents(spark, []), 16).collect() == []

"""Tests for connected components within large groups: correctness and distribution across tasks."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from moodwire.llm.linking import MEMBERS_PER_SALT, connected_components_in_groups
from moodwire.settings import MIB
from tests.builders import make_df


def run_payload_linking(
    spark, payloads: list[int], n_bytes: int
) -> tuple[list[int], int, int]:
    """Return each member's root, the number of members sent to tasks, and the oversized task count."""
    n_sent, n_oversized = (spark.sparkContext.accumulator(0) for _ in range(2))
    max_members = 2 * MEMBERS_PER_SALT

    def make_link_predicate(tile):
        values = np.asarray(tile)
        n_sent.add(len(values))
        n_oversized.add(int(len(values) > max_members))
        return lambda index, other_indices: values[other_indices] == values[index]

    payloads_df = make_df(
        spark, "doc_id bigint, payload bigint", list(enumerate(payloads))
    )
    members = payloads_df.select(
        F.lit(0).alias("group"), "doc_id", F.lit(n_bytes).alias("n_bytes")
    )
    roots = dict(
        connected_components_in_groups(
            members, payloads_df, make_link_predicate
        ).collect()
    )
    return (
        [roots.get(n, n) for n in range(len(payloads))],
        n_sent.value,
        n_oversized.value,
    )


@pytest.mark.parametrize("strays", [[], [1, 2, 3, 2, 4, 1]])
def test_large_group_of_short_texts_is_split_across_tasks(spark, strays):
    payloads = [*strays, *[0] * 3000]
    roots, n_sent, n_oversized = run_payload_linking(spark, payloads, n_bytes=10)
    assert roots == [payloads.index(payload) for payload in payloads]
    assert n_oversized == 0
    assert n_sent < 2.5 * len(payloads)


def test_task_sized_duplicates_are_linked_with_linear_work(spark):
    roots, n_sent, _ = run_payload_linking(spark, [0] * 30, n_bytes=4 * MIB)
    assert roots == [0] * 30
    assert n_sent <= 3 * 30

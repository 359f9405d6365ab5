"""Tests for exact deduplication against a pure-Python reference that groups by normalised text."""

from __future__ import annotations

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from moodwire.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.compare import assert_same_rows
from tests.llm.samples import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    SHARED_TEXT,
    documents,
    assign_shuffled_ids,
)
from tests.test_physical_plans import get_physical_plan

# A third of the rows are duplicates of one text, and a third differ only after a long common prefix.
SKEWED_ROWS = assign_shuffled_ids(
    [
        text
        for n in range(200)
        for text in (
            SHARED_TEXT.title() if n % 2 else SHARED_TEXT,
            f"{SHARED_TEXT}{n:03}",
        )
    ]
    + [f"text {n % 150}" for n in range(200)]
    + ["É", "é", "É ", "K", "K", "k", f"{SHARED_TEXT.upper()}007"]
)


def reference_exact_dedup(rows: list, choose_id) -> list[tuple]:
    groups = {}
    for doc_id, text in rows:
        if doc_id is not None:
            groups.setdefault((text or "").encode().lower(), []).append(doc_id)
    return [
        (
            i,
            choose_id(ids),
            len(ids),
            position == ids.index(choose_id(ids)),
            hashlib.sha256(text).hexdigest(),
        )
        for text, ids in groups.items()
        for position, i in enumerate(ids)
    ]


@pytest.mark.parametrize(("keep", "choose"), [("smallest", min), ("largest", max)])
@pytest.mark.parametrize(
    "rows", [SKEWED_ROWS * 2, EDGE_CASE_ROWS, []], ids=["lopsided", "odd", "none"]
)
def test_duplicate_groups_and_retained_rows_match_reference(spark, rows, keep, choose):
    docs = documents(spark, rows)
    expected = reference_exact_dedup(rows, choose)
    assert_same_rows(find_exact_duplicates(docs, keep), expected)
    extra_values = ["extra"] * len(CONFLICTING_COLUMN_NAMES)
    texts = dict(rows)
    retained_rows = [
        (doc_id, texts[doc_id], *extra_values)
        for doc_id, _, _, is_kept, _ in expected
        if is_kept
    ]
    assert_same_rows(drop_exact_duplicates(docs, keep), retained_rows)


def test_invalid_utf8_is_compared_bytewise(spark):
    rows = [(1, b"A\xff"), (2, b"a\xfe"), (3, b"a\xff")]
    binary_df = documents(spark, rows, "doc_id bigint, text binary")
    result = find_exact_duplicates(
        binary_df.withColumn("text", F.col("text").cast("string"))
    )
    assert_same_rows(result["doc_id", "keep_id"], [(1, 1), (2, 2), (3, 1)])


def test_plan_has_one_range_shuffle_and_no_python_udfs(spark):
    docs = spark.range(50).selectExpr("id AS doc_id", "string(id) AS text")
    plan = get_physical_plan(find_exact_duplicates(docs))
    assert re.findall(r"Exchange \w+|Python|Arrow", plan) == [
        "Exchange rangepartitioning"
    ]

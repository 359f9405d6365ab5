"""Prune candidate pairs of documents that are similar only because they share a template.

Two sets with Jaccard similarity t differ in at most (1 - t) / (1 + t) of their combined size
(Xiao et al., 2008). A document's *slack* is its share of that budget minus its rare shingle count.
Two documents whose slacks have a negative sum can only match if they share enough rare shingles.
Those pairs are cheap to enumerate because each rare shingle occurs in few documents.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodwire.functions.measures import or_zero
from moodwire.llm.linking import LinkCandidates
from moodwire.operators.joins import lookup_join
from moodwire.storage.scratch import materialize

# A shingle is rare if it occurs in at most this many documents. This only affects performance.
MAX_DOC_FREQUENCY = 16


def find_link_candidates(
    shingle_sets: DataFrame, threshold: Fraction
) -> LinkCandidates:
    """Find link candidates among rows of ``doc_id`` and distinct ``shingles``.

    The candidates cover every true link, so there are no false negatives.
    """
    # Scale all counts to integers so that pairs exactly at the threshold are retained.
    budget = threshold.denominator - threshold.numerator
    cost = threshold.denominator + threshold.numerator
    shingle_sets = materialize(shingle_sets, "shingles")
    postings = _count_rare_shingles_by_doc_set(shingle_sets).withColumn(
        "doc_id", F.explode("holders")
    )
    sizes = shingle_sets.groupBy("doc_id").agg(
        F.max(F.size("shingles")).cast("long").alias("n")
    )
    n_rare = postings.groupBy("doc_id").agg(F.sum("count").alias("n_rare"))
    slack = (budget * F.col("n") - cost * or_zero(F.col("n_rare"))).alias("slack")
    slacks = materialize(
        sizes.join(n_rare, "doc_id", "left").select("doc_id", slack), "slacks"
    )

    negative_slacks = slacks.filter("slack < 0")
    pairs = (
        postings.select(
            F.col("doc_id").alias("a"), F.explode("holders").alias("b"), "count"
        )
        .filter("a < b")
        .groupBy("a", "b")
        .agg(F.sum("count").alias("n_common"))
        .join(negative_slacks.toDF("a", "slack_a"), "a")
        .join(negative_slacks.toDF("b", "slack_b"), "b")
        .filter(F.col("slack_a") + F.col("slack_b") + 2 * cost * F.col("n_common") >= 0)
    )
    return LinkCandidates(
        pairs.select("a", "b"), slacks.filter("slack >= 0").select("doc_id")
    )


def _count_rare_shingles_by_doc_set(shingle_sets: DataFrame) -> DataFrame:
    """Count rare shingles, grouped by the exact set of documents (``holders``) containing them."""
    doc_shingles = shingle_sets.select("doc_id", F.explode("shingles").alias("shingle"))
    frequent = (
        doc_shingles.groupBy("shingle")
        .count()
        .filter(F.col("count") > MAX_DOC_FREQUENCY)
    )
    frequent = materialize(frequent.select("shingle"), "frequent-shingles")
    rare = lookup_join(doc_shingles, frequent, ["shingle"], "left_anti")
    doc_sets = rare.groupBy("shingle").agg(
        F.sort_array(F.collect_set("doc_id")).alias("holders")
    )
    return materialize(doc_sets.groupBy("holders").count(), "rare-shingles")

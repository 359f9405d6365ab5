"""Nearest neighbours by a join on locality-sensitive buckets.

A candidate's bucket is the side that it takes of each of some random hyperplanes (Charikar, 2002).
A query also visits the buckets beyond the planes that it is closest to (Lv et al., 2007), so the
candidates, of which there are many more, are shuffled only once.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from moodwire.operators.columns import with_column_computed_once
from moodwire.operators.joins import choose_join_strategy
from moodwire.operators.ranking import top_k_per_group
from moodwire.storage.scratch import checkpoint

TARGET_BUCKET_ROWS = 256
# A query crosses this many planes, or this share of them if that is more, to keep up its recall.
MAX_PROBE_PLANES = 8
PROBE_PLANE_FRACTION = 2 / 3
# A bucket with more candidates than this is compared in parts.
ROWS_PER_CHUNK = 4_096
QUERY_BATCH_SIZE = 1_024
NEIGHBOURS_SCHEMA = "word string, neighbour string, similarity double"


def find_nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    bucket_rows: int = TARGET_BUCKET_ROWS,
) -> DataFrame:
    """Each query's ``k`` candidates of about the greatest ``similarity``, the vectors' dot product.

    Both tables have ``word`` and ``vector``, and are read more than once. A query that finds fewer
    than ``k`` searches again in coarser buckets, until it has met every candidate.
    """
    n_candidates, width = candidates.agg(
        F.count("word"), F.max(F.size("vector"))
    ).first()
    n_planes = max(1, math.ceil(math.log2(1 + n_candidates / bucket_rows)))
    settled = []
    while True:
        found = _search_buckets(
            queries, candidates, k, _generate_hyperplanes(n_planes, width or 1)
        )
        if n_planes <= MAX_PROBE_PLANES:
            return reduce(DataFrame.union, settled, found)
        found = checkpoint(found)
        served = found.filter(F.col("rank_no") == k).select("word")
        settled.append(found.join(served, "word", "left_semi"))
        queries = checkpoint(queries.join(served, "word", "left_anti"))
        if queries.isEmpty():
            return reduce(DataFrame.union, settled)
        n_planes = max(MAX_PROBE_PLANES, n_planes - MAX_PROBE_PLANES // 2)


def _generate_hyperplanes(count: int, width: int) -> np.ndarray:
    """Random normals, at right angles as far as the dimensions allow."""
    random = np.random.default_rng(0)
    bases = [
        np.linalg.qr(random.normal(size=(width, width)))[0]
        for _ in range(0, count, width)
    ]
    return np.vstack(bases)[:count]


def _search_buckets(
    queries: DataFrame, candidates: DataFrame, k: int, planes: np.ndarray
) -> DataFrame:
    def keep_best(asking: pa.Table, offered: pa.Table) -> pa.Table:
        def matrix(table: pa.Table) -> np.ndarray:
            values = table["vector"].combine_chunks().flatten().to_numpy()
            return values.reshape(len(table), planes.shape[1])

        n_best = min(k, len(offered))
        ours = matrix(asking)
        theirs = matrix(offered)
        best = np.zeros((len(asking), n_best), np.int64)
        for at in range(0, len(asking) if n_best else 0, QUERY_BATCH_SIZE):
            scores = ours[at : at + QUERY_BATCH_SIZE] @ theirs.T
            best[at : at + len(scores)] = np.argpartition(-scores, n_best - 1)[
                :, :n_best
            ]
        return pa.table(
            {
                "word": asking["word"].take(np.repeat(np.arange(len(asking)), n_best)),
                "neighbour": offered["word"].take(best.ravel()),
                "similarity": np.einsum("qd,qkd->qk", ours, theirs[best]).ravel(),
            }
        )

    placed = _assign_buckets(candidates, planes, n_crossed=0)
    sizes = placed.groupBy("bucket").agg(
        F.ceil(F.count("word") / ROWS_PER_CHUNK).alias("n_parts")
    )
    sizes = checkpoint(sizes)
    join = choose_join_strategy(sizes)

    def in_parts(rows: DataFrame, part: Column) -> GroupedData:
        parted = join(rows, sizes, ["bucket"], "inner").withColumn("part", part)
        return parted.select("bucket", "part", "word", "vector").groupBy(
            "bucket", "part"
        )

    every_part = F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_parts") - 1))
    n_crossed = max(MAX_PROBE_PLANES, math.ceil(PROBE_PLANE_FRACTION * len(planes)))
    asking = in_parts(_assign_buckets(queries, planes, n_crossed), every_part)
    offered = in_parts(placed, F.pmod(F.xxhash64("word"), "n_parts"))
    best = asking.cogroup(offered).applyInArrow(keep_best, NEIGHBOURS_SCHEMA)
    return top_k_per_group(best, ["word"], [F.desc("similarity"), "neighbour"], k)


def _assign_buckets(rows: DataFrame, planes: np.ndarray, n_crossed: int) -> DataFrame:
    """Each row in its own ``bucket`` and in all those beyond its ``n_crossed`` closest planes."""

    def relation(normal: Column, number: Column) -> Column:
        margin = F.aggregate(
            F.zip_with(normal, "vector", lambda a, b: a * b), F.lit(0.0), add
        )
        return F.struct(
            margin.alias("margin"), F.pow(F.lit(2), number).cast("long").alias("bit")
        )

    def cross(buckets: Column, plane: Column) -> Column:
        return F.concat(
            buckets, F.transform(buckets, lambda bucket: bucket.bitwiseXOR(plane.bit))
        )

    sided = with_column_computed_once(
        rows, "planes", F.transform(F.lit(planes.tolist()), relation)
    )
    own = F.aggregate(
        F.filter("planes", lambda p: p.margin > 0)["bit"], F.lit(0).cast("long"), add
    )
    distances = F.transform("planes", lambda p: p.withField("margin", F.abs(p.margin)))
    buckets = F.aggregate(
        F.slice(F.sort_array(distances), 1, n_crossed), F.array(own), cross
    )
    return sided.select(F.explode(buckets), "word", "vector").toDF(
        "bucket", "word", "vector"
    )

"""Chosen Path similarity join (Christiani, Pagh and Sivertsen, 2018) over MinHash sketches.

Each tree node samples, on average, 1 / threshold of the sketch's MinHash tokens and assigns each of
its documents to one child per sampled token. Two documents at the similarity threshold therefore
collide in one child on average, while dissimilar documents separate quickly. Small nodes compare
their sketches pairwise, and enough independent trees are built for a pair at the threshold to
collide in at least one of them with the target recall.

Spark splits the nodes that are too large for one task, and tasks build the remaining subtrees
locally. Near-duplicates never separate, so splitting stops at a maximum depth, where nodes are
searched exhaustively regardless of size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodwire.llm import arrays
from moodwire.llm.arrays import GOLDEN_RATIO_64, mix64
from moodwire.llm.corpus import lottery
from moodwire.llm.linking import (
    LinkTest,
    connected_components_in_groups,
    flood_fill_components,
    union_components,
)
from moodwire.operators.joins import choose_join_strategy
from moodwire.settings import IntSetting, get_shuffle_partitions
from moodwire.storage.scratch import materialize, materialize_with_metrics

# Maximum number of rows in a node whose subtree is built by a single task.
TASK_NODE_ROWS = IntSetting("spark.moodwire.llm.taskNodeRows", 8192)
# Number of MinHash tokens per sketch, each truncated to one byte.
SKETCH_SIZE = 128
TOKEN_VALUES = 256
LEAF_ROWS = 32
MAX_DEPTH = 8
BUCKET_ROWS = 16_384


@dataclass(frozen=True)
class ForestConfig:
    """Forest parameters for finding a pair of similarity ``threshold`` with probability ``recall``."""

    threshold: float
    recall: float

    def __post_init__(self) -> None:
        if not (0.5 <= self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "the threshold lies from 0.5 to 1, and the recall between 0 and 1"
            )

    @property
    def n_trees(self) -> int:
        """Number of trees needed for the target recall, even if a pair must collide at ``MAX_DEPTH``."""
        min_branches, extra_branch_prob = divmod(1 / self.threshold, 1)
        collision_prob = 1.0
        for _ in range(MAX_DEPTH):
            miss_prob = 1 - self.threshold * collision_prob
            collision_prob = 1 - miss_prob**min_branches * (
                1 - extra_branch_prob + extra_branch_prob * miss_prob
            )
        return (
            1
            if collision_prob == 1
            else math.ceil(math.log(0.9 * (1 - self.recall), 1 - collision_prob))
        )

    @property
    def min_agreement(self) -> int:
        """Minimum number of matching tokens per sketch pair. Uses 10% of the false-negative budget."""
        n, p = SKETCH_SIZE, self.threshold
        binomial_cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        return sum(prob <= 0.1 * (1 - self.recall) for prob in binomial_cdf)

    def sketch_test(self, sketches: pa.ChunkedArray) -> LinkTest:
        """Return a predicate for whether sketches match closely enough to compare their sets."""
        return _make_sketch_link_test(_token_matrix(sketches), self.min_agreement)

    def grow(self, nodes: pa.Table) -> pa.Table:
        """Build the subtrees of ``nodes`` and link similar documents to their component's smallest id."""
        doc_ids, first_idx, member = np.unique(
            nodes["doc_id"], return_index=True, return_inverse=True
        )
        tokens = _token_matrix(nodes["sketch"])[first_idx]
        node = nodes["node"].to_numpy().view(np.uint64)
        depth = nodes["depth"].to_numpy()
        roots = np.arange(len(doc_ids))
        while len(member):
            order = np.argsort(node)
            member = member[order]
            node = node[order]
            depth = depth[order]
            node_sizes = np.diff(arrays.run_offsets(node))
            is_leaf = np.repeat(node_sizes <= LEAF_ROWS, node_sizes)
            is_oversized = ~is_leaf & (depth >= MAX_DEPTH)
            for link_fn, mask in (
                (_link_leaf_pairs, is_leaf),
                (_link_oversized_nodes, is_oversized),
            ):
                for a, b in link_fn(
                    member[mask], node[mask], tokens, self.min_agreement
                ):
                    roots = union_components(roots, a, b)
            needs_split = ~is_leaf & ~is_oversized
            parent, node = self._children(
                node[needs_split], tokens, member[needs_split]
            )
            member = member[needs_split][parent]
            depth = depth[needs_split][parent] + 1
        linked = np.flatnonzero(roots != np.arange(len(doc_ids)))
        return pa.table({"a": doc_ids[linked], "b": doc_ids[roots[linked]]})

    def _children(
        self, node: np.ndarray, tokens: np.ndarray, member: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        n_branches = (1 / self.threshold + mix64(node) / 2.0**64).astype(np.int64)
        parent = arrays.parent_indices(n_branches)
        branch_hash = mix64(
            node[parent]
            + arrays.concat_ranges(1, n_branches).view(np.uint64) * GOLDEN_RATIO_64
        )
        return parent, mix64(
            branch_hash + tokens[member[parent], branch_hash % SKETCH_SIZE]
        )


def compute_minhash_sketches(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return the MinHash sketch of each set of 64-bit hashes. Empty sets get an all-zero sketch."""
    multipliers = (
        mix64(np.arange(1, SKETCH_SIZE + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    non_empty = np.flatnonzero(np.diff(offsets))
    values = values.astype(np.uint32)
    min_hashes = np.zeros((len(offsets) - 1, SKETCH_SIZE), np.uint64)
    for position, multiplier in enumerate(multipliers):
        min_hashes[non_empty, position] = np.minimum.reduceat(
            values * multiplier, offsets[non_empty]
        )
    return arrays.to_binary_column(
        mix64(min_hashes).astype(np.uint8), np.arange(len(offsets)) * SKETCH_SIZE
    )


def find_candidate_links(sketches: DataFrame, forest: ForestConfig) -> DataFrame:
    """Return edges (``a``, ``b``) that connect candidate near-duplicates, a few per ``doc_id``."""
    spark = sketches.sparkSession
    n_docs = sketches.count()
    max_task_rows = TASK_NODE_ROWS.of(spark)
    root_nodes = F.explode(F.sequence(F.lit(1), F.lit(forest.n_trees))).alias("node")
    frontier = sketches.select("doc_id", "sketch", root_nodes)
    subtrees, links = [], []
    for depth in range(1, MAX_DEPTH + 1):
        frontier = _split_nodes(frontier, forest.threshold).withColumn(
            "depth", F.lit(depth)
        )
        if n_docs > max_task_rows * TOKEN_VALUES**depth:
            continue
        large_nodes = (
            frontier.groupBy("node")
            .count()
            .filter(F.col("count") > max_task_rows)
            .select("node")
        )
        large_nodes, metrics = materialize_with_metrics(
            large_nodes, "crowded-nodes", n=F.count("node")
        )
        if not metrics["n"]:
            subtrees.append(frontier)
            break
        join = choose_join_strategy(large_nodes)
        subtrees.append(join(frontier, large_nodes, ["node"], "left_anti"))
        frontier = materialize(
            join(frontier, large_nodes, ["node"], "left_semi"), "frontier"
        )
    else:
        members = frontier.select(
            F.col("node").alias("group"), "doc_id", F.lit(SKETCH_SIZE).alias("n_bytes")
        )
        payloads = sketches.select("doc_id", F.col("sketch").alias("payload"))
        links.append(
            connected_components_in_groups(members, payloads, forest.sketch_test).toDF(
                "a", "b"
            )
        )

    def build_subtrees(nodes: pa.Table) -> pa.Table:
        return forest.grow(nodes)

    n_buckets = max(
        4 * get_shuffle_partitions(sketches), n_docs * forest.n_trees // BUCKET_ROWS
    )
    nodes = reduce(DataFrame.unionByName, subtrees)
    buckets = nodes.withColumn("bucket", F.pmod("node", F.lit(n_buckets))).groupBy(
        "bucket"
    )
    return reduce(
        DataFrame.union, links, buckets.applyInArrow(build_subtrees, "a long, b long")
    ).distinct()


def _split_nodes(nodes: DataFrame, threshold: float) -> DataFrame:
    n_branches = F.floor(1 / threshold + lottery("node"))
    branches = nodes.withColumn(
        "choice", F.explode(F.sequence(F.lit(1).cast("long"), n_branches))
    )
    position = F.pmod(F.xxhash64("node", "choice"), F.lit(SKETCH_SIZE)).cast("int") + 1
    child = F.xxhash64("node", "choice", F.substring("sketch", position, 1))
    return branches.select("doc_id", "sketch", child.alias("node"))


def _token_matrix(sketches: pa.ChunkedArray) -> np.ndarray:
    return arrays.to_byte_buffers(sketches)[0].reshape(-1, SKETCH_SIZE)


def _count_matching_tokens(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left == right).view(np.uint64)).sum(axis=1)


def _make_sketch_link_test(tokens: np.ndarray, min_agreement: int) -> LinkTest:
    return (
        lambda query, candidates: _count_matching_tokens(
            tokens[candidates], tokens[query]
        )
        >= min_agreement
    )


def _link_leaf_pairs(
    member: np.ndarray, node: np.ndarray, tokens: np.ndarray, min_agreement: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    idx = np.arange(len(member))
    for offset in range(1, LEAF_ROWS):
        idx = idx[idx + offset < len(member)]
        idx = idx[node[idx] == node[idx + offset]]
        if not len(idx):
            return
        a, b = member[idx], member[idx + offset]
        is_similar = _count_matching_tokens(tokens[a], tokens[b]) >= min_agreement
        yield a[is_similar], b[is_similar]


def _link_oversized_nodes(
    member: np.ndarray, node: np.ndarray, tokens: np.ndarray, min_agreement: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for group in np.split(member, arrays.run_offsets(node)[1:-1]):
        yield group, group[
            flood_fill_components(
                len(group), _make_sketch_link_test(tokens[group], min_agreement)
            )
        ]

"""Join-based graph algorithms. Each iteration is checkpointed and only scalars are collected."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodwire.functions.measures import or_zero, total
from moodwire.operators.joins import (
    Join,
    choose_join_strategy,
    lookup_join,
    repeated_lookup,
)
from moodwire.storage.scratch import (
    checkpoint,
    checkpoint_with_metrics,
    materialize_with_metrics,
)


def page_rank(edges: DataFrame, n_iterations: int, damping: float) -> DataFrame:
    """Run weighted PageRank over the edges (``src``, ``dst``, ``weight``).

    Returns ``node``, ``weight_in`` and ``rank``. Ranks start uniform and always sum to 1. In each
    iteration a node distributes the ``damping`` fraction of its rank over its outgoing edges in
    proportion to their weight; all remaining rank is redistributed uniformly.
    """
    edges = checkpoint(edges.withColumnRenamed("src", "node"))
    endpoints = edges.select("node", F.col("weight").alias("out")).unionByName(
        edges.select(F.col("dst").alias("node"), F.col("weight").alias("in")),
        allowMissingColumns=True,
    )
    nodes, metrics = checkpoint_with_metrics(
        endpoints.groupBy("node").agg(
            total("in").alias("weight_in"), total("out").alias("weight_out")
        ),
        n=F.count("node"),
    )
    n_nodes = max(metrics["n"], 1)
    transition_prob = (damping * F.col("weight") / F.col("weight_out")).alias("share")
    transitions = lookup_join(edges, nodes, ["node"]).select(
        "node", "dst", transition_prob
    )

    # A node's rank is the sum of its incoming contributions, if any, plus the uniform term.
    incoming = nodes.select("node", F.lit(0.0).alias("received")).limit(0)
    rank = F.lit(1 / n_nodes)
    with repeated_lookup(transitions, nodes, ["node"], "left") as join:
        for _ in range(n_iterations):
            contributions = join(incoming).groupBy(F.col("dst").alias("node"))
            incoming, metrics = checkpoint_with_metrics(
                contributions.agg(F.sum(F.col("share") * rank).alias("received")),
                passed=total("received"),
            )
            rank = or_zero("received") + (1 - metrics["passed"]) / n_nodes
    return nodes.join(incoming, "node", "left").select(
        "node", "weight_in", rank.alias("rank")
    )


def find_forest_roots(parent_edges: DataFrame) -> DataFrame:
    """Return ``node``, ``root`` and ``depth`` for each (``node``, ``parent``) of an acyclic forest.

    Uses pointer jumping, so a chain of n nodes takes log2(n) iterations. Nodes leave the active
    set once they reach their root.
    """
    active = checkpoint(
        parent_edges.select(
            "node",
            F.col("parent").alias("root"),
            F.lit(1).alias("depth"),
            F.lit(False).alias("arrived"),
        )
    )
    join = choose_join_strategy(active)
    resolved: list[DataFrame] = []
    while True:
        ancestors = reduce(DataFrame.unionByName, resolved, active).select(
            F.col("node").alias("root"),
            F.col("root").alias("next_root"),
            F.col("depth").alias("next_depth"),
            F.col("arrived").alias("next_arrived"),
        )
        updated = join(active, ancestors, ["root"], "left").select(
            "node",
            F.coalesce("next_root", "root").alias("root"),
            (F.col("depth") + or_zero("next_depth")).alias("depth"),
            F.coalesce("next_arrived", F.lit(True)).alias("arrived"),
        )
        updated, metrics = checkpoint_with_metrics(
            updated, climbing=F.count_if(~F.col("arrived"))
        )
        resolved.append(updated.filter("arrived"))
        active = updated.filter(~F.col("arrived"))
        if not metrics["climbing"]:
            return reduce(DataFrame.unionByName, resolved).drop("arrived")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges (``a``, ``b``) with a representative node, ``component``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node is relabelled with the
    lowest-hashing node among itself and its neighbours, which shrinks the graph by a constant
    factor per iteration regardless of its topology.
    """
    edges = checkpoint(edges.select("a", "b"))
    label_mappings = [checkpoint(_find_min_neighbours(edges, seed=0))]
    join = choose_join_strategy(label_mappings[0])
    while True:
        for endpoint in ("a", "b"):
            edges = _relabel_nodes(edges, endpoint, label_mappings[-1], join)
        remaining_edges = edges.filter(F.col("a") != F.col("b")).distinct()
        # A checkpoint would keep the size estimate, which each iteration cubes until planning stalls.
        edges, metrics = materialize_with_metrics(
            remaining_edges, "edges", n=F.count("a")
        )
        if not metrics["n"]:
            break
        label_mappings.append(
            checkpoint(_find_min_neighbours(edges, seed=len(label_mappings)))
        )
    components = label_mappings.pop()
    for label_mapping in reversed(label_mappings):
        components = checkpoint(
            _relabel_nodes(label_mapping, "component", components, join)
        )
    return components


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    def sort_key(endpoint: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("hash"),
            F.col(endpoint).alias("name"),
        )

    endpoints = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.least(sort_key("a"), sort_key("b")).alias("low"),
    )
    return endpoints.groupBy("node").agg(F.min("low")["name"].alias("component"))


def _relabel_nodes(
    df: DataFrame, column: str, label_mapping: DataFrame, join: Join
) -> DataFrame:
    labels = label_mapping.select(
        F.col("node").alias(column), F.col("component").alias("_name")
    )
    joined = join(df, labels, [column], "left")
    return joined.withColumn(column, F.coalesce("_name", column)).select(*df.columns)

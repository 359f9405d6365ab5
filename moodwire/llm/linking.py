"""Exact connected components within groups of any size, without enumerating all pairs.

A small group is flood-filled in one task. Visited members are not compared again, so
near-duplicates cost one comparison each. A larger group is salted into buckets (``n_lanes``), which
are connected by a few anchor members replicated to every bucket. Only the *outliers*, the members
left outside the group's largest component, are then probed against all other members, one tile at
a time. If there are many outliers, the caller's candidate generator avoids most of that work.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodwire.operators.graph import connected_components
from moodwire.operators.joins import lookup_join
from moodwire.settings import MIB, IntSetting
from moodwire.storage.scratch import (
    checkpoint_with_metrics,
    materialize,
    materialize_with_metrics,
)

# How many bytes of a group one task compares. Does not affect the result.
TILE_BYTES = IntSetting("spark.moodwire.llm.tileBytes", 4 * MIB)
# Per-member overhead on top of the payload size, which bounds the number of members in a tile.
MEMBER_BYTES = 1024
# Salt buckets cost only their own members, so they are much smaller than tiles, to each of which
# the outliers must be replicated.
MEMBERS_PER_SALT = 128
MEMBERS_PER_ANCHOR = 16
LINK_BYTES = 16

# Takes a member index and an array of other indices, and returns a mask of those linked to it.
LinkTest = Callable[[int, np.ndarray], np.ndarray]


class LinkCandidates(NamedTuple):
    """Link candidates: every link is in ``pairs`` (``a``, ``b``) or has an ``unsettled`` ``doc_id``."""

    pairs: DataFrame
    unsettled: DataFrame


def flood_fill_components(n_members: int, is_linked: LinkTest) -> np.ndarray:
    """Return, for each member, the smallest index in its connected component."""
    roots = np.arange(n_members)
    unvisited = np.arange(n_members)
    while len(unvisited) > 1:
        root, unvisited = unvisited[0], unvisited[1:]
        frontier = [root]
        while frontier and len(unvisited):
            is_neighbour = is_linked(frontier.pop(), unvisited)
            roots[unvisited[is_neighbour]] = root
            frontier.extend(unvisited[is_neighbour])
            unvisited = unvisited[~is_neighbour]
    return roots


def union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union the components of each pair in ``a`` and ``b``, returning each member's lowest root."""
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def smallest_roots(links: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``root`` (the smallest id in its component) for every link endpoint.

    Each task first contracts one tile of links (``a``, ``b``) into star graphs. If there is more
    than one tile, the stars are then merged with join-based connected components.
    """

    def contract_tile(tile: pa.Table) -> pa.Table:
        ids, endpoints = np.unique(
            [tile["a"].to_numpy(), tile["b"].to_numpy()], return_inverse=True
        )
        roots = union_components(np.arange(len(ids)), *endpoints.reshape(2, -1))
        return pa.table({"doc_id": ids, "root": ids[roots]})

    links, metrics = checkpoint_with_metrics(links.select("a", "b"), n=F.count("a"))
    n_tiles = 1 + metrics["n"] * LINK_BYTES // TILE_BYTES.of(links.sparkSession)
    tiles = links.withColumn(
        "tile", F.pmod(F.xxhash64("a", "b"), F.lit(n_tiles))
    ).groupBy("tile")
    stars = materialize(
        tiles.applyInArrow(contract_tile, "doc_id long, root long"), "stars"
    )
    if n_tiles == 1:
        return stars
    components = connected_components(stars.toDF("a", "b"))
    roots = materialize(
        components.groupBy("component").agg(F.min("node").alias("root")), "roots"
    )
    with_roots = lookup_join(components, roots, ["component"])
    return with_roots.select(F.col("node").alias("doc_id"), "root")


def connected_components_in_groups(
    members: DataFrame,
    payloads: DataFrame,
    make_link_test: Callable[[pa.ChunkedArray], LinkTest],
    find_candidates: Callable[[DataFrame], LinkCandidates] | None = None,
) -> DataFrame:
    """Return ``doc_id`` and ``root``, the smallest id connected to it through its groups' members.

    ``members`` has ``group``, ``doc_id`` and ``n_bytes``, the size of that document's ``payload``
    in ``payloads``. ``make_link_test`` builds the link test for a batch of payloads, and
    ``find_candidates`` generates candidate links for a large set of them. A document that is its
    own root may be omitted, and a document in several groups may have one root per group.
    """

    def flood_fill_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("doc_id")
        ids = tile["doc_id"].to_numpy()
        roots = ids[flood_fill_components(len(ids), make_link_test(tile["payload"]))]
        linked_ids, first_indices = np.unique(ids[ids != roots], return_index=True)
        is_partial = np.full(len(linked_ids), tile["n_lanes"][0].as_py() > 1)
        return pa.table(
            {
                "a": linked_ids,
                "b": roots[ids != roots][first_indices],
                "is_part": is_partial,
            }
        )

    def find_links(assignments: DataFrame) -> DataFrame:
        assignments = assignments.select("group", "doc_id", "n_lanes", "tile", "party")
        tiles = lookup_join(payloads, assignments, ["doc_id"]).groupBy(
            "group", "tile", "party"
        )
        links = tiles.applyInArrow(flood_fill_tile, "a long, b long, is_part boolean")
        return materialize(links, "links")

    members, metrics = materialize_with_metrics(
        lookup_join(members, _plan_group_layouts(members), ["group"]),
        "members",
        n_split=F.count_if(F.col("n_lanes") > 1),
    )
    n_salts = F.col("n_lanes")
    # With only a few long texts, sampling may pick no anchor, so the smallest id is always one.
    is_sampled = _hash_bucket(n_salts * MEMBERS_PER_ANCHOR, "anchor") == 0
    is_anchor = is_sampled | (F.col("doc_id") == F.col("first_id"))
    salts = F.when(is_anchor, _all_buckets(n_salts)).otherwise(
        F.array(_hash_bucket(n_salts, "lane"))
    )
    links = find_links(
        members.withColumn("tile", F.explode(salts)).withColumn("party", F.lit(0))
    )
    unsalted_roots = links.filter("not is_part").select(
        F.col("a").alias("doc_id"), F.col("b").alias("root")
    )
    if not metrics["n_split"]:
        return unsalted_roots

    members, salted_roots = members.filter("n_lanes > 1"), smallest_roots(
        links.filter("is_part")
    )
    probes, metrics = materialize_with_metrics(
        _outside_main_component(members, salted_roots), "strays", n=F.count("doc_id")
    )
    if not metrics["n"]:
        return unsalted_roots.unionByName(salted_roots)

    batch_plan = _plan_probe_batches(probes)
    multi_batch_groups = batch_plan.filter("n_parties > 1")
    if find_candidates and not multi_batch_groups.isEmpty():
        multi_batch_members = lookup_join(
            members, multi_batch_groups, ["group"], "left_semi"
        )
        candidates = find_candidates(
            lookup_join(
                payloads, multi_batch_members.select("doc_id"), ["doc_id"], "left_semi"
            )
        )
        subgroups = smallest_roots(candidates.pairs).withColumnRenamed("root", "group")
        subgroups = subgroups.join(
            multi_batch_members.select("doc_id", "n_bytes"), "doc_id"
        )
        salted_roots = salted_roots.union(
            connected_components_in_groups(subgroups, payloads, make_link_test)
        )
        probes = _choose_smaller_probe_set(
            probes,
            multi_batch_members.join(candidates.unsettled, "doc_id", "left_semi"),
            multi_batch_groups,
        )
        batch_plan = _plan_probe_batches(probes)

    probes, targets = (
        lookup_join(df, batch_plan, ["group"]) for df in (probes, members)
    )
    # Give each tile about as many targets as a batch has probes, and at least a salt bucket's worth.
    salts_per_tile = F.ceil(F.col("n_guests") / F.col("n_parties") / MEMBERS_PER_SALT)
    n_target_tiles = F.greatest("n_tiles", F.ceil(n_salts / salts_per_tile))
    probes = probes.withColumn("party", _hash_bucket("n_parties", "party"))
    probes = probes.withColumn("tile", F.explode(_all_buckets(n_target_tiles)))
    targets = targets.withColumn("party", F.explode(_all_buckets(F.col("n_parties"))))
    targets = targets.withColumn("tile", _hash_bucket(n_target_tiles, "tile"))
    probe_links = find_links(probes.unionByName(targets)).select("a", "b")
    return unsalted_roots.unionByName(smallest_roots(probe_links.union(salted_roots)))


def _required_tile_count(members: DataFrame) -> Column:
    total_bytes = F.sum(F.col("n_bytes") + MEMBER_BYTES)
    return F.least(
        F.ceil(total_bytes / TILE_BYTES.of(members.sparkSession)), F.count("doc_id")
    )


def _plan_group_layouts(members: DataFrame) -> DataFrame:
    """Compute each group's ``n_tiles``, salt count (``n_lanes``) and smallest id (``first_id``)."""
    n_tiles = _required_tile_count(members)
    n_salts = F.greatest(n_tiles, F.ceil(F.count("doc_id") / MEMBERS_PER_SALT))
    layouts = members.groupBy("group").agg(
        n_tiles.alias("n_tiles"),
        n_salts.alias("n_lanes"),
        F.min("doc_id").alias("first_id"),
    )
    return materialize(layouts, "layouts")


def _plan_probe_batches(probes: DataFrame) -> DataFrame:
    """Count each group's probes (``n_guests``) and tile-sized probe batches (``n_parties``)."""
    counts = (
        _required_tile_count(probes).alias("n_parties"),
        F.count("doc_id").alias("n_guests"),
    )
    return materialize(probes.groupBy("group").agg(*counts), "parties")


def _choose_smaller_probe_set(
    outliers: DataFrame, unresolved: DataFrame, groups: DataFrame
) -> DataFrame:
    """Return the outliers, or the unresolved members for groups where they need fewer batches."""
    counts = _plan_probe_batches(unresolved).select(
        "group", F.col("n_parties").alias("n_unsettled")
    )
    batch_counts = groups.join(counts, "group", "left")
    replaced_groups = batch_counts.filter(
        "coalesce(n_unsettled, 0) < n_parties"
    ).select("group")
    outliers = lookup_join(outliers, replaced_groups, ["group"], "left_anti")
    unresolved = lookup_join(unresolved, replaced_groups, ["group"], "left_semi")
    return materialize(outliers.unionByName(unresolved), "guests")


def _hash_bucket(n_buckets: Column | str, seed: str) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), "doc_id"), n_buckets)


def _all_buckets(n_buckets: Column) -> Column:
    return F.sequence(F.lit(0).cast("long"), n_buckets - 1)


def _outside_main_component(members: DataFrame, roots: DataFrame) -> DataFrame:
    with_roots = members.join(roots, "doc_id", "left").withColumn(
        "root", F.coalesce("root", "doc_id")
    )
    component_sizes = with_roots.groupBy("group", "root").count()
    main_roots = component_sizes.groupBy("group").agg(
        F.max(F.struct("count", "root"))["root"].alias("main")
    )
    with_main_root = lookup_join(
        with_roots, materialize(main_roots, "main-components"), ["group"]
    )
    return with_main_root.filter("root != main").select(*members.columns)

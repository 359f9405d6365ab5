"""Link items that frequently co-occur in baskets, without a full self-join of large baskets."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodwire.functions.measures import total
from moodwire.operators.graph import connected_components
from moodwire.operators.joins import lookup_join, salted_join
from moodwire.settings import get_shuffle_partitions
from moodwire.storage.scratch import checkpoint, checkpoint_with_metrics

# Candidate partners checked per item in each wide basket before falling back to a self-join.
NUM_TRIAL_PARTNERS = 3
PAIRS_PER_BLOCK = 250_000


@dataclass(frozen=True)
class CooccurrenceRule:
    """Thresholds for linking two items.

    The items must share at least ``min_shared`` baskets and have a Jaccard similarity of at least
    1 / ``one_in``.

    ``max_narrow`` does not affect the result. Baskets up to this size are "narrow" and are
    self-joined; larger ones are "wide".
    """

    min_shared: int
    one_in: int
    max_narrow: int = 24

    def holds(self, n_shared: Column, n_union: Column) -> Column:
        """Check whether the intersection and union basket counts meet both thresholds."""
        return (n_shared >= self.min_shared) & (n_shared * self.one_in >= n_union)

    def links(self, n_shared: Column) -> Column:
        """Check whether ``n_shared`` shared baskets link the item profiles ``a`` and ``b``."""
        return self.holds(n_shared, F.col("a.n") + F.col("b.n") - n_shared)


def build_spanning_edges(baskets: DataFrame, rule: CooccurrenceRule) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connected components as the rule's full graph.

    ``baskets`` has a unique ``basket`` key, its distinct ``items``, and a ``weight`` giving the
    number of identical baskets that the row represents.

    Only narrow baskets are fully self-joined, so each yields a bounded number of pairs. The result
    is still exact: wide baskets are counted for the narrow pairs that they could push over the
    thresholds, and searched for edges supported by wide baskets alone.
    """
    basket_items = baskets.select(
        "basket",
        "weight",
        F.size("items").alias("width"),
        F.explode("items").alias("item"),
    ).withColumn("is_wide", F.col("width") > rule.max_narrow)
    profiles, metrics = checkpoint_with_metrics(
        _build_item_profiles(basket_items).filter(
            F.col("profile.n") >= rule.min_shared
        ),
        n_wide=total("profile.n_wide"),
    )
    basket_items = checkpoint(
        lookup_join(basket_items.filter(F.col("width") > 1), profiles, ["item"])
    )
    narrow_df = basket_items.filter(~F.col("is_wide"))
    wide_df = basket_items.filter("is_wide")

    left = narrow_df.select("basket", "weight", F.col("profile").alias("a"))
    joined = left.join(
        narrow_df.select("basket", F.col("profile").alias("b")), "basket"
    )
    pairs = _count_shared_baskets(joined.filter(F.col("a") < F.col("b")))
    if not metrics["n_wide"]:
        return _filter_linked_pairs(pairs, rule)
    pairs = checkpoint(pairs)
    edges = _filter_linked_pairs(
        pairs.union(_add_wide_basket_counts(pairs, wide_df, rule)), rule
    )
    return _add_wide_only_edges(edges, wide_df, rule)


def _filter_linked_pairs(pairs: DataFrame, rule: CooccurrenceRule) -> DataFrame:
    linked_pairs = pairs.filter(
        rule.links(F.col("shared")) & (F.col("a") != F.col("b"))
    )
    return linked_pairs.select(F.col("a.item").alias("a"), F.col("b.item").alias("b"))


def _build_item_profiles(basket_items: DataFrame) -> DataFrame:
    """Build each item's ``profile``: its basket count ``n`` and wide basket count ``n_wide``.

    ``kind`` is a 128-bit fingerprint shared by items that occur in exactly the same wide baskets.
    """

    def when_wide(value: Column) -> Column:
        return F.when(F.col("is_wide"), value)

    profile = F.struct(
        F.sum("weight").alias("n"),
        total(when_wide(F.col("weight"))).alias("n_wide"),
        "item",
    )
    fingerprint = F.array(
        *(F.bit_xor(when_wide(F.xxhash64(F.lit(seed), "basket"))) for seed in range(2))
    )
    return basket_items.groupBy("item").agg(
        profile.alias("profile"), fingerprint.alias("kind")
    )


def _count_shared_baskets(pairs: DataFrame) -> DataFrame:
    """Return one row per profile pair (``a``, ``b``) with its ``shared`` basket count."""
    return pairs.groupBy("a", "b").agg(F.sum("weight").alias("shared"))


def _add_wide_basket_counts(
    pairs: DataFrame, wide_df: DataFrame, rule: CooccurrenceRule
) -> DataFrame:
    """Return the pairs that need wide baskets to satisfy the rule, with those baskets counted."""
    upper_bound = F.col("shared") + F.least("a.n_wide", "b.n_wide")
    candidate_pairs = pairs.filter(
        rule.links(upper_bound) & ~rule.links(F.col("shared"))
    )
    return (
        salted_join(
            wide_df.select("basket", F.col("profile").alias("a")),
            candidate_pairs,
            ["a"],
        )
        .join(
            wide_df.select("basket", "weight", F.col("profile").alias("b")),
            ["basket", "b"],
        )
        .groupBy("a", "b")
        .agg((F.max("shared") + F.sum("weight")).alias("shared"))
    )


def _add_wide_only_edges(
    edges: DataFrame, wide_df: DataFrame, rule: CooccurrenceRule
) -> DataFrame:
    """Add enough edges to connect all items that are linked through wide baskets alone.

    Anything linked this way to an item is also linked to the least frequent item of the same
    ``kind``. Only those representatives are therefore paired, and every other item is checked
    against just the representative's partner with the most slack. A few trial pairs per item are
    checked first and usually connect nearly everything; only items still disconnected are joined.
    """
    eligible = wide_df.filter(rule.holds(F.col("profile.n_wide"), F.col("profile.n")))
    items = checkpoint(eligible.select("kind", F.col("profile").alias("a")).distinct())
    representatives = eligible.groupBy("basket", "weight", "kind").agg(
        F.min("profile").alias("profile")
    )
    representatives = checkpoint(representatives)

    same_kind_pairs = salted_join(
        items, items.groupBy("kind").agg(F.min("a").alias("b")), ["kind"]
    )
    trial_pairs = same_kind_pairs.select("a", "b", F.col("a.n_wide").alias("shared"))
    trial_pairs = trial_pairs.union(
        _add_wide_basket_counts(_trial_pairs(representatives), representatives, rule)
    )
    edges = checkpoint(edges.union(_filter_linked_pairs(trial_pairs, rule)))

    groups = checkpoint(_group_connected_kinds(items, connected_components(edges)))
    cross_group_pairs = _count_shared_baskets(
        _pairs_across_camps(lookup_join(representatives, groups, ["kind"]))
    )
    linked_pairs = checkpoint(cross_group_pairs.filter(rule.links(F.col("shared"))))

    symmetric_pairs = linked_pairs.union(linked_pairs.select("b", "a", "shared"))
    slack = (rule.one_in + 1) * F.col("shared") - F.col("b.n")
    best_partners = symmetric_pairs.groupBy("a").agg(
        F.max_by(F.struct("b", "shared"), slack).alias("partner")
    )
    partners_by_kind = best_partners.join(items, "a").select("kind", "partner")
    candidate_pairs = salted_join(items, partners_by_kind, ["kind"]).select(
        "a", "partner.*"
    )
    return edges.union(_filter_linked_pairs(linked_pairs.union(candidate_pairs), rule))


def _trial_pairs(basket_items: DataFrame) -> DataFrame:
    """Pair each item with the next few in each basket, sorted to keep likely matches adjacent."""
    frequency_window = Window.partitionBy("basket").orderBy("profile.n", "kind")
    partners = F.array(
        *(
            F.lead("profile", i + 1).over(frequency_window)
            for i in range(NUM_TRIAL_PARTNERS)
        )
    )
    pairs = basket_items.withColumn("partners", partners).select(
        F.col("profile").alias("a"), F.explode(F.array_compact("partners")).alias("b")
    )
    return pairs.distinct().withColumn("shared", F.lit(0))


def _group_connected_kinds(items: DataFrame, components: DataFrame) -> DataFrame:
    """Assign each ``kind`` a group key, ``camp``.

    Kinds share a group only if all their items are already in the same connected component.
    """
    item_components = items.join(components, F.col("a.item") == F.col("node"), "left")
    component = F.coalesce("component", "a.item")
    kind_if_split = F.when(F.min(component) != F.max(component), F.col("kind"))
    group_key = F.struct(
        F.min(component).alias("component"), kind_if_split.alias("kind")
    )
    return item_components.groupBy("kind").agg(group_key.alias("camp"))


def _pairs_across_camps(basket_items: DataFrame) -> DataFrame:
    """Generate each basket's unique item pairs across ``camp`` groups, in blocks of bounded size.

    Every such pair has an item outside the basket's largest group, so only those items are
    hash-partitioned into blocks. Each block is then joined to the whole basket.
    """
    basket_window = Window.partitionBy("basket")
    with_group_size = basket_items.withColumn(
        "n_allies", F.count("*").over(Window.partitionBy("basket", "camp"))
    )
    basket_size = F.count("*").over(basket_window)
    n_pairs = (basket_size - F.max("n_allies").over(basket_window)) * basket_size
    basket_items = checkpoint(
        with_group_size.withColumn("rank", F.struct("n_allies", "camp"))
        .withColumn("is_outsider", F.col("rank") < F.max("rank").over(basket_window))
        .withColumn("n_blocks", F.ceil(n_pairs / PAIRS_PER_BLOCK))
        .filter("n_blocks > 0")
    )
    block_id = F.pmod(F.xxhash64("kind"), "n_blocks")
    all_block_ids = F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_blocks") - 1))
    join_sides = (
        basket_items.filter("is_outsider").select("basket", block_id, F.struct("*")),
        basket_items.select("basket", all_block_ids, F.struct("*")),
    )
    # The join inputs are small, so Spark would coalesce their partitions without an explicit count.
    left, right = (
        side.toDF("basket", "block", name).repartition(
            get_shuffle_partitions(side), "basket", "block"
        )
        for side, name in zip(join_sides, ("one", "other"))
    )
    pairs = left.join(right, ["basket", "block"]).filter(
        F.col("one.rank") < F.col("other.rank")
    )
    profile_cols = "one.profile", "other.profile"
    return pairs.select(
        F.least(*profile_cols).alias("a"),
        F.greatest(*profile_cols).alias("b"),
        "one.weight",
    )

"""Hashtag reports. A post with multiple hashtags is counted in full for each of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodwire.functions.measures import or_zero
from moodwire.operators import posts
from moodwire.operators.cooccurrence import CooccurrenceRule, build_spanning_edges
from moodwire.operators.emotion import MEASURES, aggregate_emotion, with_means
from moodwire.operators.graph import connected_components
from moodwire.operators.joins import lookup_join, salted_join
from moodwire.operators.ranking import top_k_per_group
from moodwire.operators.scoring import Lexicon
from moodwire.sources.tables import Tables
from moodwire.storage.scratch import checkpoint

TOP_POLARIZING = 50
MIN_POLARIZING_POSTS = 5
TOP_TRENDING = 10
HASHTAG_COOCCURRENCE_RULE = CooccurrenceRule(min_shared=2, one_in=10)


def aggregate_emotion_by_hashtag(statuses: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Aggregate emotion and distinct authors per hashtag, without deduplicating posts."""
    tagged_posts = posts.select_post_texts(
        statuses.filter(_may_have_tags()), "author_id", "entities"
    )
    post_hashtags = lexicon.score(tagged_posts).withColumn(
        "hashtag", F.explode(posts.hashtags())
    )
    summaries = aggregate_emotion(
        post_hashtags, ["hashtag"], F.count_distinct("author_id").alias("n_authors")
    )
    return with_means(summaries.select("hashtag", "n_authors", *MEASURES))


def get_top_polarizing_hashtags(
    statuses: DataFrame,
    lexicon: Lexicon,
    k: int = TOP_POLARIZING,
    min_posts: int = MIN_POLARIZING_POSTS,
) -> DataFrame:
    """Return the top ``k`` hashtags by ``division``, which is 1 for a 50/50 positive/negative split."""
    counts = (
        _score_tagged_posts(statuses, lexicon)
        .select(F.explode("hashtags").alias("hashtag"), "sentiment")
        .groupBy("hashtag")
        .agg(
            F.count("*").alias("n_posts"),
            F.count_if(F.col("sentiment") > 0).alias("n_positive"),
            F.count_if(F.col("sentiment") < 0).alias("n_negative"),
        )
        .filter(F.col("n_posts") >= min_posts)
        .withColumn(
            "division", 2 * F.least("n_positive", "n_negative") / F.col("n_posts")
        )
    )
    top_hashtags = top_k_per_group(
        counts, [], [F.desc("division"), F.desc("n_posts"), "hashtag"], k
    )
    return top_hashtags.select("rank_no", *counts.columns)


def get_top_trending_hashtags(
    statuses: DataFrame, lexicon: Lexicon, k: int = TOP_TRENDING
) -> DataFrame:
    """Return the top ``k`` hashtags per day by day-over-day ``growth``."""
    hashtag_window = Window.partitionBy("hashtag").orderBy(F.unix_date("created_day"))
    daily_stats = (
        _score_tagged_posts(statuses, lexicon)
        .select("created_day", F.explode("hashtags").alias("hashtag"), "sentiment")
        .groupBy("created_day", "hashtag")
        .agg(F.count("*").alias("n_posts"), F.avg("sentiment").alias("mean_sentiment"))
        .withColumn(
            "n_previous",
            or_zero(F.sum("n_posts").over(hashtag_window.rangeBetween(-1, -1))),
        )
        .withColumn("growth", (F.col("n_posts") + 1) / (F.col("n_previous") + 1))
    )
    top_hashtags = top_k_per_group(
        daily_stats,
        ["created_day"],
        [F.desc("growth"), F.desc("n_posts"), "hashtag"],
        k,
    )
    return top_hashtags.select(
        "created_day",
        "rank_no",
        "hashtag",
        "n_posts",
        "n_previous",
        "growth",
        "mean_sentiment",
    )


def themes(
    statuses: DataFrame,
    lexicon: Lexicon,
    rule: CooccurrenceRule = HASHTAG_COOCCURRENCE_RULE,
) -> DataFrame:
    """Assign each hashtag to a theme: its connected component in the co-occurrence graph.

    A theme is named after its lexicographically smallest hashtag. A post is counted once per
    theme, even if it has several of that theme's hashtags.
    """
    baskets = checkpoint(
        _score_tagged_posts(statuses, lexicon)
        .groupBy(F.col("hashtags").alias("items"))
        .agg(F.count("*").alias("weight"), F.sum("sentiment").alias("sentiment"))
        .withColumn("basket", F.monotonically_increasing_id())
    )
    components = connected_components(build_spanning_edges(baskets, rule))
    basket_items = baskets.select(
        "basket", "weight", "sentiment", F.explode("items").alias("node")
    )
    basket_items = lookup_join(basket_items, components, ["node"], "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    component_tags = basket_items.select(
        "component", F.col("node").alias("hashtag")
    ).distinct()
    theme_sizes = component_tags.groupBy("component").agg(
        F.min("hashtag").alias("theme"), F.count("*").alias("n_hashtags")
    )
    theme_totals = (
        basket_items.drop("node")
        .distinct()
        .groupBy("component")
        .agg(F.sum("weight").alias("n_posts"), F.sum("sentiment").alias("sentiment"))
    )
    return salted_join(
        component_tags, theme_sizes.join(theme_totals, "component"), ["component"]
    ).drop("component")


def _may_have_tags() -> Column:
    return F.size("entities.hashtags") > 0


def _score_tagged_posts(statuses: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return ``created_day``, ``hashtags`` and ``sentiment`` for deduplicated posts with hashtags."""
    versions = posts.select_post_versions(
        statuses, posts.created_day(), posts.hashtags().alias("hashtags")
    )
    is_tagged = F.size("hashtags") > 0
    scored = lexicon.score(versions, F.when(is_tagged, F.col("text")))
    return posts.keep_first_versions(scored).filter(is_tagged)


def hashtag_emotion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return post emotion metrics per hashtag."""
    tables = Tables(spark, data_dir)
    return aggregate_emotion_by_hashtag(
        tables["statuses"], Lexicon.last_wins(tables["lexicon"])
    )


def polarizing_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most polarizing hashtags, whose opposing scores would cancel out in a sum."""
    tables = Tables(spark, data_dir)
    return get_top_polarizing_hashtags(
        tables["statuses"], Lexicon.last_wins(tables["lexicon"])
    )


def trending_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten fastest-growing hashtags per day with their mean sentiment."""
    tables = Tables(spark, data_dir)
    return get_top_trending_hashtags(
        tables["statuses"], Lexicon.last_wins(tables["lexicon"])
    )


def hashtag_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hashtags clustered into themes, with each theme's total sentiment."""
    tables = Tables(spark, data_dir)
    return themes(tables["statuses"], Lexicon.last_wins(tables["lexicon"]))

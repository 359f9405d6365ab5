"""Retweet and reply reports. Statuses are deduplicated by id, keeping the first delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire.functions.measures import polarity, total
from moodwire.operators import posts
from moodwire.operators.emotion import aggregate_emotion
from moodwire.operators.graph import find_forest_roots, page_rank
from moodwire.operators.joins import salted_join
from moodwire.operators.ranking import earliest
from moodwire.operators.scoring import Lexicon
from moodwire.sources.tables import Tables
from moodwire.storage.scratch import checkpoint

PAGE_RANK_ITERATIONS = 20
DAMPING_FACTOR = 0.85


def aggregate_retweets_by_polarity(statuses: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Aggregate retweet counts and follower reach for positive, neutral and negative posts."""
    retweet_stats = (
        _get_unique_retweets(statuses, "author.followers_count")
        .groupBy(F.col("retweeted_status_id").alias("status_id"))
        .agg(F.count("*").alias("n_retweets"), F.sum("followers_count").alias("reach"))
    )
    return (
        posts.keep_first_versions(lexicon.score(posts.select_post_versions(statuses)))
        .join(retweet_stats, "status_id", "left")
        .groupBy(polarity(F.col("sentiment")).alias("polarity"))
        .agg(
            F.count("*").alias("n_posts"),
            F.count("n_retweets").alias("n_retweeted"),
            total("n_retweets").alias("n_retweets"),
            total("reach").alias("added_reach"),
        )
        .withColumn("retweets_per_post", F.col("n_retweets") / F.col("n_posts"))
    )


def influence(statuses: DataFrame, iterations: int = PAGE_RANK_ITERATIONS) -> DataFrame:
    """Compute author PageRank on retweeter-to-author edges, excluding self-retweets."""
    edges = (
        _get_unique_retweets(statuses, "author_id", "retweeted_author_id")
        .filter(F.col("author_id") != F.col("retweeted_author_id"))
        .groupBy(
            F.col("author_id").alias("src"), F.col("retweeted_author_id").alias("dst")
        )
        .agg(F.count("*").alias("weight"))
    )
    return page_rank(edges, iterations, DAMPING_FACTOR).toDF(
        "author_id", "n_retweets", "influence"
    )


def aggregate_thread_emotion(statuses: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Aggregate the size, depth and emotion of each reply thread with at least two posts.

    A reply's parent must have a lower id, which prevents cycles. A reply whose parent is
    missing becomes the root of its own thread.
    """
    versions = posts.select_post_versions(
        statuses, "author_id", F.col("reply_to_status_id").alias("parent")
    )
    nodes = posts.keep_first_versions(lexicon.score(versions)).withColumnRenamed(
        "status_id", "node"
    )
    nodes = checkpoint(
        nodes.select("node", "parent", "author_id", "sentiment", "passion")
    )
    reply_edges = nodes.filter(F.col("parent") < F.col("node")).select("node", "parent")
    existing_ids = nodes.select(F.col("node").alias("parent"))
    replies = find_forest_roots(
        salted_join(reply_edges, existing_ids, ["parent"], "left_semi")
    )
    roots = replies.select(
        F.col("root").alias("node"), "root", F.lit(0).alias("depth")
    ).distinct()
    threads = aggregate_emotion(
        replies.unionByName(roots).join(nodes, "node"),
        [F.col("root").alias("root_id")],
        F.count_distinct("author_id").alias("n_authors"),
        F.max("depth").alias("max_depth"),
        F.min_by("sentiment", "depth").alias("root_sentiment"),
    )
    return threads.select(
        "root_id",
        "n_posts",
        "n_authors",
        "max_depth",
        "root_sentiment",
        "sentiment",
        "passion",
    )


def _get_unique_retweets(statuses: DataFrame, *columns: str) -> DataFrame:
    deliveries = statuses.select(
        "status_id", "received_at", "retweeted_status_id", *columns
    )
    return earliest(deliveries, ["status_id"], "received_at").filter(
        ~posts.is_original()
    )


def retweet_amplification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retweet counts and reach by post polarity. Retweets themselves are not scored."""
    tables = Tables(spark, data_dir)
    return aggregate_retweets_by_polarity(
        tables["statuses"], Lexicon.last_wins(tables["lexicon"])
    )


def author_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's influence, measured as PageRank on the retweet graph."""
    return influence(Tables(spark, data_dir)["statuses"])


def reply_thread_emotion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return emotion metrics for each reply thread, keyed by its root post id."""
    tables = Tables(spark, data_dir)
    return aggregate_thread_emotion(
        tables["statuses"], Lexicon.last_wins(tables["lexicon"])
    )

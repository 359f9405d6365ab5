"""Cluster authors by their share of positive and negative posts."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire.operators import posts
from moodwire.operators.scoring import Lexicon
from moodwire.sources.tables import Tables
from moodwire.storage.scratch import checkpoint

N_SEGMENTS = 4
MIN_POSTS = 3
SHARE_COLUMNS = ("positive_share", "negative_share")

# Restart k-means with a new seed until no cluster is empty and this share of variance is explained.
MIN_EXPLAINED_VARIANCE = 0.5
MAX_STARTS = 10


def segment_authors(
    statuses: DataFrame, lexicon: Lexicon, k: int = N_SEGMENTS
) -> DataFrame:
    """Assign each author with at least three posts to one of ``k`` segments using k-means.

    Segments are numbered from the most negative to the most positive.
    """
    authors = checkpoint(
        posts.keep_first_versions(
            lexicon.score(posts.select_post_versions(statuses, "author_id"))
        )
        .groupBy("author_id")
        .agg(
            F.count("*").alias("n_posts"),
            (F.count_if(F.col("sentiment") > 0) / F.count("*")).alias("positive_share"),
            (F.count_if(F.col("sentiment") < 0) / F.count("*")).alias("negative_share"),
        )
        .filter(F.col("n_posts") >= MIN_POSTS)
    )
    centroids = sorted(_fit_centroids(authors, k), key=lambda c: (c[0] - c[1], c[0]))
    positive, negative = map(F.col, SHARE_COLUMNS)
    distances = F.array(
        *(F.hypot(positive - x, negative - y) for x, y in centroids or [(0.0, 0.0)])
    )
    nearest = F.array_position(distances, F.array_min(distances)) - 1
    return authors.withColumn("segment", nearest.cast("int"))


def _fit_centroids(authors: DataFrame, k: int) -> list[tuple[float, float]]:
    # Many authors have identical features, so cluster the distinct points, weighted by count.
    points = checkpoint(authors.groupBy(*SHARE_COLUMNS).count())
    sample_points = points.select(*SHARE_COLUMNS).take(k + 1)
    if len(sample_points) <= k:
        return [tuple(point) for point in sample_points]

    total_sum_of_squares = authors.agg(
        F.count("*") * sum(map(F.var_pop, SHARE_COLUMNS))
    ).first()[0]
    points = points.withColumn("features", array_to_vector(F.array(*SHARE_COLUMNS)))

    def compute_cost(model: KMeansModel) -> tuple[int, float]:
        n_empty_clusters = k - sum(size > 0 for size in model.summary.clusterSizes)
        return n_empty_clusters, model.summary.trainingCost / total_sum_of_squares

    models = []
    for seed in range(MAX_STARTS):
        models.append(
            KMeans(k=k, weightCol="count", seed=seed, maxIter=100, tol=1e-6).fit(points)
        )
        if compute_cost(models[-1]) <= (0, 1 - MIN_EXPLAINED_VARIANCE):
            break
    return [
        tuple(centroid.tolist())
        for centroid in min(models, key=compute_cost).clusterCenters()
    ]


def author_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster authors into four sentiment segments."""
    tables = Tables(spark, data_dir)
    return segment_authors(tables["statuses"], Lexicon.last_wins(tables["lexicon"]))

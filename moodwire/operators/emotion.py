"""Emotion summaries: ``n_posts``, ``sentiment`` and ``passion``.

All three measures are additive, so summaries can be merged in any order. Means are derived from
the sums as a final step.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodwire.functions.measures import total

MEASURES = ("n_posts", "sentiment", "passion")


def aggregate_emotion(
    scored_df: DataFrame, keys: Sequence[Column | str], *extra_aggs: Column
) -> DataFrame:
    """Aggregate scored rows into an emotion summary per key, followed by any extra aggregates."""
    return scored_df.groupBy(*keys).agg(
        F.count("*").alias("n_posts"),
        total("sentiment").alias("sentiment"),
        total("passion").alias("passion"),
        *extra_aggs,
    )


def merge_summaries(summaries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge summaries that share a key by summing all non-key columns."""
    measures = [name for name in summaries.columns if name not in keys]
    return summaries.groupBy(*keys).agg(*(total(name).alias(name) for name in measures))


def with_means(summaries: DataFrame) -> DataFrame:
    """Add ``mean_sentiment`` and ``mean_passion``, which are null when there are no posts."""
    return summaries.withColumns(
        {
            "mean_sentiment": F.try_divide("sentiment", "n_posts"),
            "mean_passion": F.try_divide("passion", "n_posts"),
        }
    )

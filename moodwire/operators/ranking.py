"""Top-k and per-key row selection. Rows are reduced map-side first, so groups can be very large."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows per group, or overall if ungrouped, ranked in ``rank_no``."""
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    candidates = df if group_cols else df.orderBy(*order_by).limit(k)
    return candidates.withColumn("rank_no", rank).filter(F.col("rank_no") <= k)


def earliest(df: DataFrame, keys: Sequence[str], order_by: Column | str) -> DataFrame:
    """Return the row with the minimum ``order_by`` per key. Tied rows must be identical."""
    return _select_row_per_key(F.min_by, df, keys, order_by)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Column | str
) -> DataFrame:
    """Return the row with the maximum ``order_by`` per key. Tied rows must be identical."""
    return _select_row_per_key(F.max_by, df, keys, order_by)


def _select_row_per_key(
    agg_func: Callable[..., Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Column | str,
) -> DataFrame:
    # Aggregate each column separately rather than as one struct, so that fixed-width columns do
    # not require a sort-based aggregation.
    value_cols = [name for name in df.columns if name not in keys]
    return df.groupBy(*keys).agg(
        *(agg_func(name, order_by).alias(name) for name in value_cols)
    )

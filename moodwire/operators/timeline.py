"""Time-ordered operators, bucketed by time so that a hot key is spread across tasks."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodwire.functions.measures import or_zero
from moodwire.functions.times import HOUR, floor_time, shift_time
from moodwire.operators.joins import salted_join
from moodwire.operators.ranking import latest_per_key


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    totals: Mapping[str, str],
    bucket_size: timedelta = HOUR,
) -> DataFrame:
    """Add a per-key running total over time for each ``output: input`` column pair in ``totals``.

    The running total within each bucket is offset by the sum of all earlier buckets, so the
    per-key window processes only one row per bucket. ``df`` is scanned twice.
    """
    bucketed = df.withColumn("_bucket", floor_time(time_col, bucket_size))
    preceding = (
        Window.partitionBy(*keys)
        .orderBy("_bucket")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = bucketed.groupBy(*keys, "_bucket").agg(
        *(
            or_zero(F.sum(F.sum(col)).over(preceding)).alias(name)
            for name, col in totals.items()
        )
    )
    bucket_window = Window.partitionBy(*keys, "_bucket").orderBy(time_col)
    running_totals = {
        name: F.col(name) + or_zero(F.sum(col).over(bucket_window))
        for name, col in totals.items()
    }
    return (
        bucketed.join(offsets, [*keys, "_bucket"])
        .withColumns(running_totals)
        .drop("_bucket")
    )


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_time: str,
    right_time: str,
    tolerance: timedelta,
    bucket_size: timedelta = HOUR,
) -> DataFrame:
    """Left join each row to the latest ``right`` row for its key, at most ``tolerance`` earlier.

    ``right`` must be unique by key and time. The distinct ``left`` timestamps are sorted together
    with the ``right`` rows in their bucket, and each bucket's last ``right`` row is replicated to
    the later buckets within ``tolerance``. Both inputs are scanned more than once.
    """
    payload_cols = [name for name in right.columns if name != key]
    bucketed_right = right.select(
        key,
        floor_time(right_time, bucket_size).alias("_bucket"),
        F.col(right_time).alias(left_time),
        F.struct(*payload_cols).alias("_mark"),
    )
    next_buckets = [
        shift_time("_bucket", bucket_size, n + 1)
        for n in range(math.ceil(tolerance / bucket_size))
    ]
    carried_forward = latest_per_key(
        bucketed_right, [key, "_bucket"], left_time
    ).withColumn("_bucket", F.explode(F.array(*next_buckets)))
    probes = left.select(
        key, floor_time(left_time, bucket_size).alias("_bucket"), left_time
    ).distinct()

    is_probe = F.col("_mark").isNull()
    bucket_window = Window.partitionBy(key, "_bucket").orderBy(left_time, is_probe)
    matches = (
        bucketed_right.unionByName(carried_forward)
        .unionByName(probes, allowMissingColumns=True)
        .withColumn("_latest", F.last("_mark", ignorenulls=True).over(bucket_window))
        .filter(
            is_probe
            & (F.col(left_time) <= shift_time(F.col("_latest")[right_time], tolerance))
        )
        .select(key, left_time, "_latest.*")
    )
    return salted_join(left, matches, [key, left_time], "left")


def merge_sessions(intervals: DataFrame, key: str, gap: timedelta) -> DataFrame:
    """Merge each key's intervals (``first_at`` to ``last_at``) that are at most ``gap`` apart.

    All other columns are summed. Callers pass one interval per ``gap``-sized time bucket, or
    previously merged sessions, so a key's window grows with the time range, not the event count.
    """
    key_window = Window.partitionBy(key).orderBy("first_at", "last_at")
    max_prior_end = F.max("last_at").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    measures = [
        name for name in intervals.columns if name not in (key, "first_at", "last_at")
    ]
    return (
        intervals.withColumn(
            "_breaks", F.col("first_at") > shift_time(max_prior_end, gap)
        )
        .withColumn("_session", F.count_if("_breaks").over(key_window))
        .groupBy(key, "_session")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            *(F.sum(name).alias(name) for name in measures),
        )
        .drop("_session")
    )

"""Distributed sums: tree aggregation of per-partition arrays and running sums over skewed keys."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodwire.functions.measures import or_zero
from moodwire.llm.arrays import iter_text_blocks
from moodwire.storage.scratch import materialize

SLICE_ELEMENTS = 2**15
FAN_IN = 512
SLICES_SCHEMA = "start long, data binary"


def sum_over_texts(
    texts: DataFrame,
    add: Callable[[np.ndarray, pa.RecordBatch], None],
    shape: tuple[int, ...],
    dtype: type,
    block_bytes: int,
    text_col: str = "text",
) -> np.ndarray:
    """Sum a fixed-shape statistic over all rows. ``add`` accumulates one block into an array.

    Each task builds one partial array. These are sliced and summed by a two-level tree aggregation,
    so the driver collects only the final array regardless of the number of tasks.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial = np.zeros(shape, dtype)
        for block in iter_text_blocks(batches, block_bytes, text_col):
            add(partial, block)
        for start in range(0, partial.size, SLICE_ELEMENTS):
            part = partial.ravel()[start : start + SLICE_ELEMENTS]
            if part.any():
                yield pa.record_batch({"start": [start], "data": [part.tobytes()]})

    def merge(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        parts = (
            np.frombuffer(data.as_py(), dtype)
            for batch in batches
            for data in batch["data"]
        )
        yield pa.record_batch(
            {"start": [key[0].as_py()], "data": [sum(parts).tobytes()]}
        )

    merged = (
        texts.mapInArrow(sum_partition, SLICES_SCHEMA)
        .withColumn("branch", F.floor(F.spark_partition_id() / FAN_IN))
        .groupBy("start", "branch")
        .applyInArrow(merge, SLICES_SCHEMA)
        .groupBy("start")
        .applyInArrow(merge, SLICES_SCHEMA)
    )
    result = np.zeros(shape, dtype)
    for start, data in merged.collect():
        result.ravel()[start : start + SLICE_ELEMENTS] = np.frombuffer(data, dtype)
    return result


def assign_range_buckets(
    rows: DataFrame, key: str, order_cols: Sequence[str]
) -> DataFrame:
    """Range-partition rows by ``key`` and ``order_cols``, adding the bucket id as ``stretch``.

    Buckets are roughly equal in size. Their boundaries are sampled, so the result is materialized
    to keep them consistent for all downstream steps.
    """
    bucketed = rows.repartitionByRange(key, *order_cols).withColumn(
        "stretch", F.spark_partition_id()
    )
    return materialize(bucketed, "stretches")


def add_running_sums(
    rows: DataFrame, key: str, order_cols: Sequence[str], **values: Column
) -> DataFrame:
    """Add an inclusive running sum per key for each of ``values``.

    ``rows`` must come from :func:`assign_range_buckets`. Sums are computed within each bucket, so
    the window over a whole key processes only one row per bucket.
    """
    preceding = (
        Window.partitionBy(key)
        .orderBy("stretch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bucket_offsets = rows.groupBy(key, "stretch").agg(
        *(
            or_zero(F.sum(F.sum(value)).over(preceding)).alias(name)
            for name, value in values.items()
        )
    )
    bucket_window = Window.partitionBy(key, "stretch").orderBy(*order_cols)
    cumulative = bucket_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = {
        name: F.col(name) + F.sum(value).over(cumulative)
        for name, value in values.items()
    }
    return rows.join(bucket_offsets, [key, "stretch"]).withColumns(sums)

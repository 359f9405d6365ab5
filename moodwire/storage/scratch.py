"""Checkpointing, materialization and caching of intermediate results that survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from moodwire.settings import COALESCE_CACHED_PARTITIONS

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, which all executors must be able to access.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    context = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    if not shared_dir:
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="moodwire-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory, truncating its lineage."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Run :func:`checkpoint` and collect the named aggregates in the same pass."""
    observation = Observation()
    checkpointed_df = checkpoint(
        rows.observe(
            observation, *(agg.alias(name) for name, agg in aggregates.items())
        )
    )
    return checkpointed_df, observation.get


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Write a DataFrame to Parquet in the shared directory and read it back.

    Unlike a checkpoint, the result is compressed, has a known size and supports column pruning.
    """
    path = new_scratch_dir(rows.sparkSession, prefix)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, prefix: str, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Run :func:`materialize` and collect the named aggregates in the same pass."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *(agg.alias(name) for name, agg in aggregates.items())
    )
    return materialize(observed_df, prefix), observation.get


def release_shuffles(spark: SparkSession) -> None:
    """Trigger a driver GC to free the disk space of finished shuffles before the next large one.

    Spark deletes shuffle files when their plans are garbage collected, which can otherwise take
    30 minutes.
    """
    spark.sparkContext._jvm.System.gc()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within a ``with`` block, keeping lineage to recompute lost partitions."""
    if rows.is_cached:
        yield rows
        return
    COALESCE_CACHED_PARTITIONS.apply_to(rows.sparkSession)
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()

"""Readers for raw files written by the collectors. Every row includes its source file name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire.functions.measures import total
from moodwire.settings import MIB

# Placeholder for an empty value in a Hive-style name=value partition directory.
HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Target feed input size per task, and the estimated cost of opening a file, both in bytes.
TARGET_TASK_BYTES = 64 * MIB
FILE_OPEN_COST_BYTES = 16 * 1024


def read_post_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read text files, returning ``file_name`` and ``payload`` for each line."""
    lines_df = spark.read.text(folder, recursiveFileLookup=True)
    path = _unescape_path(F.col("_metadata.file_path"))
    return lines_df.select(path.alias("file_name"), F.col("value").alias("payload"))


def read_feed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each XML file as one fetch, using its modification time as ``fetched_at``.

    The company and feed id come from the path: ``<company>/<feed id>.xml``, any file under
    ``company=<company>`` and ``feed_id=<feed id>`` directories, or ``company=<company>/<feed id>.xml``.
    Spark skips zero-byte files.
    """

    def extract_from_path(name: str, fallback_pattern: str) -> Column:
        raw_value = F.nullif(
            F.regexp_extract("path", f".*/{name}=([^/]+)/", 1), F.lit("")
        )
        partition_value = _unescape_path(
            F.replace(raw_value, F.lit(HIVE_DEFAULT_PARTITION))
        )
        return F.coalesce(
            partition_value, F.regexp_extract("path", fallback_pattern, 1)
        ).alias(name)

    files_df = spark.read.load(folder, "binaryFile", recursiveFileLookup=True)
    n_tasks = _estimate_num_tasks(files_df)
    fetches_df = files_df.coalesce(n_tasks).select(
        F.col("path").alias("file_name"),
        extract_from_path("feed_id", r"/([^/]+?)(\.[^./]*)?\z"),
        extract_from_path("company", r"/([^/]+)/[^/]+\z"),
        F.col("modificationTime").alias("fetched_at"),
        F.col("content").alias("body"),
    )
    # Repartition to avoid skew: Spark orders files by size, so one task would get all the large ones.
    return fetches_df.repartition(n_tasks, "file_name")


def _estimate_num_tasks(files_df: DataFrame) -> int:
    """Estimate the task count from file sizes. Spark's default is one task per 32 small files."""
    n_cores = files_df.sparkSession.sparkContext.defaultParallelism
    n_bytes = (
        files_df.coalesce(n_cores)
        .agg(total(F.col("length") + FILE_OPEN_COST_BYTES))
        .first()[0]
    )
    return max(n_cores, n_bytes // TARGET_TASK_BYTES)


def _unescape_path(path: Column) -> Column:
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))

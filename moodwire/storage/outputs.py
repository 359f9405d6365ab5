"""Writers for plain Parquet outputs.

A job writes each table to a subdirectory of its output directory, and a rerun overwrites only that
table. Other contents of the output directory are left untouched.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

OUTCOME = "outcome"
KEPT = "kept"
QUARANTINE = "quarantine"


def overwrite_table(df: DataFrame, output: str, table: str) -> DataFrame:
    """Overwrite a table with ``df`` and return a DataFrame that reads the written data."""
    table_path = f"{output}/{table}"
    df.write.mode("overwrite").parquet(table_path)
    return _read_back(df, table_path)


def overwrite_partitioned_table(
    df: DataFrame, output: str, table: str, partition_column: str
) -> DataFrame:
    """Like :func:`overwrite_table`, but partitioned by ``partition_column``.

    Rebalancing writes each small partition to one file and splits skewed ones across tasks.
    """
    table_path = f"{output}/{table}"
    _write_partitioned(
        df.hint("rebalance", partition_column), table_path, partition_column
    )
    return _read_back(df, table_path)


def overwrite_partition(
    df: DataFrame, output: str, table: str, partition_column: str, value: int | date
) -> None:
    """Overwrite the partition for a single day or micro-batch, even if ``df`` is empty."""
    df.drop(partition_column).write.mode("overwrite").parquet(
        f"{output}/{table}/{partition_column}={value}"
    )


def overwrite_daily_partitions(
    df: DataFrame, output: str, table: str, partition_column: str, day: date | None
) -> DataFrame:
    """Overwrite one daily partition, or all of them if ``day`` is None, and return the full table."""
    if day is None:
        return overwrite_partitioned_table(df, output, table, partition_column)
    overwrite_partition(df, output, table, partition_column, day)
    return _read_back(df, f"{output}/{table}")


def _write_partitioned(df: DataFrame, table_path: str, partition_column: str) -> None:
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(partition_column).parquet(table_path)


def _read_back(df: DataFrame, table_path: str) -> DataFrame:
    return (
        df.sparkSession.read.schema(df.schema).parquet(table_path).select(*df.columns)
    )


@dataclass(frozen=True)
class IngestResult:
    """The valid and quarantined rows written by an ingest job, with their counts."""

    table: DataFrame
    quarantine: DataFrame
    n_kept: int
    n_rejected: int

    def __str__(self) -> str:
        n_read = self.n_kept + self.n_rejected
        return f"read {n_read}, kept {self.n_kept}, quarantined {self.n_rejected}"


def write_validated_table(
    validated_df: DataFrame,
    output: str,
    table: str,
    valid_columns: Sequence[str],
    rejected_columns: Sequence[str],
    sort_columns: Sequence[str] = (),
) -> IngestResult:
    """Overwrite a table with two partitions: valid rows (null ``reason``) and quarantined rows.

    Valid rows keep ``valid_columns``. Quarantined rows keep ``rejected_columns`` and the reason,
    nested in the ``rejected`` struct. All rows are decoded and written in a single pass, so nothing
    is cached and no row can be lost between writes. Each file is sorted by ``sort_columns``.
    """
    is_valid = F.col("reason").isNull()
    observation = Observation()
    counts = F.count_if(is_valid).alias("n_kept"), F.count("reason").alias("n_rejected")
    routed_df = validated_df.observe(observation, *counts).select(
        *(F.when(is_valid, F.col(name)).alias(name) for name in valid_columns),
        F.when(~is_valid, F.struct(*rejected_columns, "reason")).alias("rejected"),
        F.when(is_valid, KEPT).otherwise(QUARANTINE).alias(OUTCOME),
    )
    table_path = f"{output}/{table}"
    _write_partitioned(
        routed_df.sortWithinPartitions(OUTCOME, *sort_columns), table_path, OUTCOME
    )
    result = IngestResult(
        *_split_by_outcome(_read_back(routed_df, table_path)), **observation.get
    )
    log.info("%s: %s", table, result)
    return result


def read_validated_table(
    spark: SparkSession, output: str, table: str
) -> tuple[DataFrame, DataFrame]:
    """Return the valid and quarantined rows of a non-empty table written by an ingest job."""
    return _split_by_outcome(spark.read.parquet(f"{output}/{table}"))


def _split_by_outcome(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    is_valid = F.col(OUTCOME) == KEPT
    return df.filter(is_valid).drop("rejected", OUTCOME), df.filter(~is_valid).select(
        "rejected.*"
    )

"""Required Spark settings and the library's size thresholds. Thresholds never affect results."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

MIB = 1024 * 1024


@dataclass(frozen=True)
class IntSetting:
    """An integer setting that can be overridden in the Spark session config."""

    name: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the value configured in the session, or the default if it is unset."""
        return int(spark.conf.get(self.name, str(self.default)))


@dataclass(frozen=True)
class RequiredSetting:
    """A required Spark setting that cannot be set per query.

    It is applied to whichever session the code runs in and is never reverted, because other jobs
    may be sharing that session.
    """

    name: str
    value: str

    def apply_to(self, spark: SparkSession) -> None:
        """Set this value in the session config."""
        spark.conf.set(self.name, self.value)


# JSON objects may contain duplicate keys; the last value wins.
ALLOW_DUPLICATE_JSON_KEYS = RequiredSetting(
    "spark.sql.variant.allowDuplicateKeys", "true"
)
# The default timestamp encoding has no statistics, which prevents data skipping on time filters.
PARQUET_TIMESTAMP_MICROS = RequiredSetting(
    "spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS"
)
# Without this, a cached shuffle is not coalesced and writes one small file per partition.
COALESCE_CACHED_PARTITIONS = RequiredSetting(
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", "true"
)

# Maximum size of a word lookup table that is inlined in the query plan instead of joined.
MAX_INLINE_BYTES = IntSetting("spark.moodwire.maxInlineBytes", 4 * MIB)
# Maximum size of a table to broadcast.
MAX_BROADCAST_BYTES = IntSetting("spark.moodwire.maxBroadcastBytes", 32 * MIB)
# Row count at which a join key is treated as skewed and salted.
HOT_KEY_ROWS = IntSetting("spark.moodwire.hotKeyRows", 10_000)
# Word count at which a block of posts is full when propagating scores between words.
BLOCK_WORDS = IntSetting("spark.moodwire.blockWords", 1_000_000)
# Maximum amount of a table that a load may rewrite solely for small-file compaction.
COMPACTION_BYTES = IntSetting("spark.moodwire.compactionBytes", 32 * MIB)
# Approximate micro-batch size when a stream processes a backlog. Each batch is committed separately.
MAX_BATCH_BYTES = IntSetting("spark.moodwire.maxBatchBytes", 256 * 1024 * MIB)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))

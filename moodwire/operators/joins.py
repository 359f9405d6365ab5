"""Skew-tolerant equi-joins between a large DataFrame and a lookup table with few rows per key."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from moodwire.functions.measures import or_zero, total
from moodwire.operators.columns import named
from moodwire.settings import HOT_KEY_ROWS, MAX_BROADCAST_BYTES, get_shuffle_partitions
from moodwire.storage.scratch import cached

MAX_HOT_KEYS = 1_000
MIN_HOT_KEY_SAMPLES = 50

Join = Callable[[DataFrame, DataFrame, Sequence[str], str], DataFrame]
Lookup = Callable[[DataFrame], DataFrame]


def fits_broadcast(table: DataFrame) -> bool:
    """Check whether a table's estimated size is within the broadcast limit. Scans it once."""
    row_bytes = sum((_estimate_field_bytes(field) for field in table.schema), F.lit(8))
    return table.agg(total(row_bytes)).first()[0] <= MAX_BROADCAST_BYTES.of(
        table.sparkSession
    )


def choose_join_strategy(table: DataFrame) -> Join:
    """Return the join function for tables up to this size: broadcast if it fits, else salted."""
    return _broadcast_join if fits_broadcast(table) else salted_join


def lookup_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to ``table`` with a broadcast or salted join, depending on the table's size."""
    return choose_join_strategy(table)(rows, table, on, how)


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    hot: list[int] | None = None,
) -> DataFrame:
    """Run a shuffle join that salts the hot keys of ``rows`` to spread them over many tasks.

    Only the rows of ``table`` with hot keys are replicated. Adaptive query execution cannot handle
    the skew when ``table`` is an aggregate on the join key, which is the usual case here. The join
    keys must have the same types on both sides, and ``how`` must not preserve unmatched rows of
    ``table``. Hot keys are detected by sampling ``rows`` unless their hashes are given in ``hot``.
    """
    hot = find_hot_keys(rows, on) if hot is None else hot
    if not hot:
        return rows.join(table, list(on), how)
    n_salts = _salts_per_key(rows, on, hot)
    return _join_salted(_add_salt(rows, n_salts), table, on, how, n_salts)


@contextmanager
def repeated_lookup(
    rows: DataFrame, like: DataFrame, on: Sequence[str], how: str = "inner"
) -> Iterator[Lookup]:
    """Yield a function that joins ``rows`` to successive tables, none larger than ``like``.

    The join strategy is chosen once. ``rows`` is cached with the partitioning that the join needs,
    so each iteration shuffles or broadcasts only its lookup table.
    """
    if fits_broadcast(like):
        with cached(rows):
            yield lambda table: _broadcast_join(rows, table, on, how)
    else:
        n_salts = _salts_per_key(rows, on, find_hot_keys(rows, on))
        partitioned = _add_salt(rows, n_salts).repartition(
            get_shuffle_partitions(rows), *on, "_salt"
        )
        with cached(partitioned.sortWithinPartitions(*on, "_salt")) as partitioned:
            yield lambda table: _join_salted(partitioned, table, on, how, n_salts)


def find_hot_keys(
    rows: DataFrame, on: Sequence[str], min_rows: int | None = None
) -> list[int]:
    """Return the hashes of keys with roughly ``min_rows`` rows or more, estimated from a sample.

    The hashes affect only partitioning, not results. A key cut off by the ``MAX_HOT_KEYS`` limit
    accounts for at most about 0.1% of the rows. A streaming DataFrame cannot be sampled in advance,
    so it returns an empty list.
    """
    if rows.isStreaming:
        return []
    threshold = min_rows or HOT_KEY_ROWS.of(rows.sparkSession)
    fraction = min(1.0, MIN_HOT_KEY_SAMPLES / threshold)
    sample_counts = rows.select(*on).sample(fraction, seed=0).groupBy(*on).count()
    return find_hot_keys_from_counts(sample_counts, on, threshold * fraction)


def find_hot_keys_from_counts(
    counts: DataFrame, on: Sequence[str], min_count: float | None = None
) -> list[int]:
    """Like :func:`find_hot_keys`, but use a precomputed ``count`` per key."""
    threshold = min_count or HOT_KEY_ROWS.of(counts.sparkSession)
    hot_key_counts = counts.filter(F.col("count") >= threshold).orderBy(F.desc("count"))
    return [
        key_hash
        for (key_hash,) in hot_key_counts.select(F.xxhash64(*on)).take(MAX_HOT_KEYS)
    ]


def deterministic_row_hash(rows: DataFrame) -> Column:
    """Return a hash that distinguishes rows, except for duplicates within one partition.

    Unlike a random number or a row number, it is stable across task retries.
    """
    hashable_cols = [
        name
        for name, dtype in rows.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    return F.xxhash64(F.spark_partition_id(), *map(named, hashable_cols))


def _broadcast_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    return rows.join(F.broadcast(table), list(on), how)


def _salts_per_key(rows: DataFrame, on: Sequence[str], hot: list[int]) -> Column:
    return F.when(F.xxhash64(*on).isin(hot), get_shuffle_partitions(rows)).otherwise(1)


def _add_salt(rows: DataFrame, n_salts: Column) -> DataFrame:
    salt = F.pmod(deterministic_row_hash(rows), n_salts).cast("int")
    return rows.withColumn("_salt", F.when(n_salts > 1, salt).otherwise(0))


def _join_salted(
    salted: DataFrame, table: DataFrame, on: Sequence[str], how: str, n_salts: Column
) -> DataFrame:
    if salted.select(*on).dtypes != table.select(*on).dtypes:
        raise TypeError(f"join keys {list(on)} must have the same types on both sides")
    replicated = table.withColumn("_salt", F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return salted.join(replicated, [*on, "_salt"], how).drop("_salt")


def _estimate_field_bytes(field: StructField) -> Column:
    if isinstance(field.dataType, (StringType, BinaryType)):
        return 8 + or_zero(F.octet_length(field.name))
    if isinstance(field.dataType, (ArrayType, MapType, StructType)):
        return 8 + or_zero(F.octet_length(F.to_json(field.name)))
    return F.lit(8)

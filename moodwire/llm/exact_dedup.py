"""Sort-based exact deduplication using only built-in Spark functions.

The corpus is range-partitioned on a prefix of the normalised text. Spark's external sort then makes
equal texts adjacent, and each text is compared in full with the previous one. Equality is never
decided by a hash.

Hot keys that would skew a partition are salted, with the salt stored in the ``lane`` column. The
row kept for each text and salt then goes through a second sort, which deduplicates across salts.
"""

from __future__ import annotations

import string
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodwire.llm.corpus import select_id_and_text, drop_null_ids, null_to_empty
from moodwire.operators.columns import named
from moodwire.operators.joins import find_hot_keys, lookup_join
from moodwire.settings import get_shuffle_partitions
from moodwire.storage.scratch import materialize

KeepPolicy = Literal["smallest", "largest"]

# Spark collects a sample of keys on the driver to choose range boundaries, so keys must be short.
SPLITTER_CHARS = 32
MIN_HOT_KEY_ROWS = 64


def find_exact_duplicates(
    docs: DataFrame,
    keep: KeepPolicy = "smallest",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Group texts that are identical after lower-casing A-Z, and choose one row to keep per group.

    For each row, returns ``doc_id``, ``keep_id`` (the smallest or largest id in its group),
    ``group_size``, ``kept`` and ``text_sha256`` (a lookup key for matching against other corpora).

    Null and empty texts are treated as equal. Duplicate rows all count towards the group size, and
    at most one of them is kept. Rows with a null id are dropped.
    """
    unsalted, salted = _split_by_key_frequency(
        select_id_and_text(docs, id_col, text_col), "doc_id", "text"
    )
    output_cols = ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    unsalted_result = _compare_adjacent_rows(unsalted, "text", keep).select(
        *output_cols
    )
    if salted is None:
        return unsalted_result

    per_salt = _compare_adjacent_rows(salted, "text", keep)
    per_salt = materialize(
        per_salt.withColumn("row", F.when(F.col("kept"), F.col("row"))), "lanes"
    )
    across_salts = _compare_across_salts(per_salt, "text", keep).select(
        F.col("doc_id").alias("keep_id"),
        "text_sha256",
        F.struct("keep_id", "group_size", "kept").alias("final"),
    )
    merged = lookup_join(
        per_salt, materialize(across_salts, "finals"), ["keep_id", "text_sha256"]
    )
    is_kept = (F.col("kept") & F.col("final.kept")).alias("kept")
    return unsalted_result.unionByName(
        merged.select(
            "doc_id", "final.keep_id", "final.group_size", is_kept, "text_sha256"
        )
    )


def drop_exact_duplicates(
    docs: DataFrame,
    keep: KeepPolicy = "smallest",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows kept by :func:`find_exact_duplicates`, with all columns unchanged."""
    unsalted, salted = _split_by_key_frequency(
        drop_null_ids(docs, id_col), id_col, text_col
    )
    deduplicated = (
        _compare_adjacent_rows(unsalted, text_col, keep).filter("kept").select("row.*")
    )
    if salted is None:
        return deduplicated
    across_salts = _compare_across_salts(
        _compare_adjacent_rows(salted, text_col, keep), text_col, keep
    )
    return deduplicated.union(across_salts.filter("kept").select("row.*"))


def normalise_text(text: Column) -> Column:
    """Lower-case A-Z only and cast to binary, preserving any invalid UTF-8 bytes."""
    is_ascii = (F.octet_length(text) == F.length(text)) & F.is_valid_utf8(text)
    ascii_lowered = text
    for letter in string.ascii_uppercase:
        ascii_lowered = F.replace(ascii_lowered, F.lit(letter), F.lit(letter.lower()))
    return F.when(is_ascii, F.lower(text)).otherwise(ascii_lowered).cast("binary")


def _split_by_key_frequency(
    docs: DataFrame, id_col: str, text_col: str
) -> tuple[DataFrame, DataFrame | None]:
    """Add sort keys and split into unsalted rows and salted hot-key rows (``None`` if no key is hot)."""
    text = null_to_empty(text_col)
    rows = docs.select(
        F.struct("*").alias("row"),
        named(id_col).alias("doc_id"),
        normalise_text(F.substring(text, 1, SPLITTER_CHARS)).alias("head"),
        F.octet_length(text).alias("n_bytes"),
        F.lit(1).alias("group_size"),
    )
    n_partitions = get_shuffle_partitions(docs)
    hot_keys = find_hot_keys(
        rows, ["head", "n_bytes"], max(MIN_HOT_KEY_ROWS, rows.count() // n_partitions)
    )
    if not hot_keys:
        return rows, None
    is_hot_key = F.xxhash64("head", "n_bytes").isin(hot_keys)
    salt = F.pmod(F.xxhash64("doc_id"), F.lit(n_partitions))
    return rows.filter(~is_hot_key), rows.filter(is_hot_key).withColumn("lane", salt)


def _compare_adjacent_rows(
    rows: DataFrame, text_col: str, keep: KeepPolicy
) -> DataFrame:
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep is 'smallest' or 'largest', not {keep!r}")
    partition_keys = [
        name for name in ("head", "n_bytes", "lane") if name in rows.columns
    ]
    id_order = F.asc("doc_id") if keep == "smallest" else F.desc("doc_id")
    sort_window = Window.partitionBy(*partition_keys).orderBy("content", id_order)
    group_window = Window.partitionBy(*partition_keys, "content").orderBy(id_order)
    full_group_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    content = normalise_text(F.coalesce(F.col("row")[text_col], F.lit("")))
    dedup_cols = {
        "kept": ~F.lag("content").over(sort_window).eqNullSafe(F.col("content")),
        "keep_id": F.first("doc_id").over(full_group_window),
        "group_size": F.sum("group_size").over(full_group_window),
        "text_sha256": F.sha2("content", 256),
    }
    partitioned = rows.repartitionByRange(*partition_keys).withColumn(
        "content", content
    )
    return partitioned.withColumns(dedup_cols).drop("content")


def _compare_across_salts(
    per_salt: DataFrame, text_col: str, keep: KeepPolicy
) -> DataFrame:
    # Re-salt by content hash to co-locate equal texts and spread out those that only share a prefix and length.
    representatives = per_salt.filter("kept").withColumn(
        "lane", F.xxhash64("text_sha256")
    )
    return _compare_adjacent_rows(representatives, text_col, keep)

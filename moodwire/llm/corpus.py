"""Corpus table schemas, and the projections and filters shared by all operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire.functions.measures import total
from moodwire.llm.arrays import ROW_OVERHEAD_BYTES
from moodwire.operators.columns import named
from moodwire.operators.joins import fits_broadcast

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}
N_FOLDS = 5


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a corpus table from ``<data_dir>/<table>.parquet``."""
    return spark.read.schema(SCHEMAS[table]).parquet(f"{data_dir}/{table}.parquet")


def null_to_empty(text_col: str) -> Column:
    """Cast a column to string and replace nulls with the empty string."""
    return F.coalesce(named(text_col).cast("string"), F.lit(""))


def to_valid_utf8(text_col: str) -> Column:
    """Apply :func:`null_to_empty` and substitute the replacement character for invalid UTF-8."""
    return F.make_valid_utf8(null_to_empty(text_col))


def drop_null_ids(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Drop rows with a null id."""
    return docs.filter(named(id_col).isNotNull())


def select_id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select ``doc_id`` and ``text``, dropping null ids and replacing null text with an empty string."""
    doc_id = named(id_col).cast("long").alias("doc_id")
    return drop_null_ids(docs, id_col).select(
        doc_id, null_to_empty(text_col).alias("text")
    )


def estimate_text_bytes(texts: DataFrame) -> int:
    """Estimate the total size in bytes of ``text`` plus per-row overhead, in a single pass."""
    return texts.agg(
        total(F.octet_length("text").cast("long") + ROW_OVERHEAD_BYTES)
    ).first()[0]


def is_held_out(id_col: str = "doc_id") -> Column:
    """Flag the deterministic 20% holdout set, whose labels must not be used for training."""
    return F.crc32(named(id_col).cast("string")) % N_FOLDS == 0


def lottery(*keys: Column | str) -> Column:
    """Hash the keys to a deterministic pseudo-random number in [0, 1)."""
    return F.pmod(F.xxhash64(F.lit("lottery"), *keys), F.lit(2**53)) / 2**53


def exclude_ids(docs: DataFrame, ids: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Drop rows whose id is null or matches a ``doc_id`` in ``ids``, preserving all columns."""
    excluded_ids = ids.select(F.col("doc_id").alias(id_col))
    excluded_ids = (
        F.broadcast(excluded_ids) if fits_broadcast(excluded_ids) else excluded_ids
    )
    filtered_docs = drop_null_ids(docs, id_col).join(excluded_ids, id_col, "left_anti")
    return filtered_docs.select(*map(named, docs.columns))

"""Five-stage pipeline from raw documents to packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the directory containing the label and benchmark tables. All stages but the last are
filters that preserve the input schema and values. Every stage drops rows with a null ``doc_id``,
treats null text as empty and returns an empty result for empty input. Duplicate rows are removed
by the exact deduplication stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodwire.llm import decontamination, exact_dedup, near_dedup, quality, queries
from moodwire.llm.corpus import read_corpus
from moodwire.storage.scratch import materialize, release_shuffles


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labelled subset of ``docs``."""
    return quality.drop_low_quality(
        docs, queries.fit_quality_model(docs, sf_dir), queries.MIN_QUALITY
    )


def keep_first_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on text, ignoring ASCII case, and keep the row with the smallest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def keep_first_near_copy(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (80% similarity on five-word shingles)."""
    return near_dedup.drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, verbatim or paraphrased."""
    return decontamination.drop_contaminated(
        docs, read_corpus(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, returning one row per segment with its ids."""
    return queries.pack(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("exact_dedup", keep_first_copy),
    ("near_dedup", keep_first_near_copy),
    ("decontamination", keep_uncontaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus in ``sf_dir``, materializing intermediate results as Parquet."""
    docs = read_corpus(spark, sf_dir)
    *filter_stages, (_, final_stage) = STAGES
    for name, stage in filter_stages:
        docs = materialize(stage(spark, docs, sf_dir), name)
        release_shuffles(spark)
    return final_stage(spark, docs, sf_dir)

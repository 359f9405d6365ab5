"""Queries that run each corpus operator on a directory of standard tables with production settings.

Each query returns a manifest that records the outcome for every row, with digests instead of text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire.llm import (
    chat_format,
    decontamination,
    exact_dedup,
    language_id,
    near_dedup,
    packing,
    quality,
    sharding,
    substring_dedup,
    warc,
)
from moodwire.llm.corpus import is_held_out, read_corpus
from moodwire.llm.tokenizer import resolve_tokenizer_path
from moodwire.storage.scratch import new_scratch_dir

MIN_QUALITY = 0.3
TOKENIZER = "byte_bpe_50k.json"
END_ID = 1
N_SHARDS = 16


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word passages found in earlier documents; return word counts and a text digest."""
    stripped = substring_dedup.remove_repeated_passages(
        read_corpus(spark, data_dir), window=13
    )
    single_spaced = F.trim(
        F.regexp_replace("text", r"[\t-\r][\t-\r ]*| [\t-\r ]+", " ")
    )
    digest = F.sha2(single_spaced, 256).alias("kept_sha256")
    return stripped.select("doc_id", "n_words", "n_removed", digest)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 80% Jaccard similarity of two-word shingles."""
    return near_dedup.find_near_duplicates(
        read_corpus(spark, data_dir), shingle_words=2
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates and mark the document with the largest id in each group as kept."""
    return exact_dedup.find_exact_duplicates(
        read_corpus(spark, data_dir), keep="largest"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report the strongest match for each."""
    docs = read_corpus(spark, data_dir)
    leaks = decontamination.find_leaks(docs, read_corpus(spark, data_dir, "benchmark"))
    return decontamination.flag_contaminated(docs, leaks)


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations as ChatML with assistant spans, dropping any that prefix another."""
    return chat_format.format_conversations(
        read_corpus(spark, data_dir, "conversations")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the held-out documents."""
    docs = read_corpus(spark, data_dir)
    model = language_id.train_language_model(docs.filter(~is_held_out()))
    predicted = language_id.identify_languages(docs, model)
    return predicted.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed 2,048-token training sequences."""
    chunks = pack(read_corpus(spark, data_dir))
    crc = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", crc, "doc_tokens", "sequence_id", "offset"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether it meets ``MIN_QUALITY``."""
    docs = read_corpus(spark, data_dir)
    scored = quality.score_quality(docs, fit_quality_model(docs, data_dir))
    predicted = (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards balanced by byte size, co-locating identical texts.

    ``law`` is the balancing criterion. ``grown_shard``, the assignment after adding one shard, is
    null: only key-based sharding can guarantee it, since balancing by bytes reassigns everything.
    """
    assignments = sharding.assign_shards(read_corpus(spark, data_dir), N_SHARDS)
    criterion = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return assignments.select(
        "doc_id", "size", "text_crc32", criterion, "shard", "slot", grown_shard
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and return each page's record metadata."""
    warc_dir = new_scratch_dir(spark, "warc")
    warc.write_warc(read_corpus(spark, data_dir, "pages"), warc_dir)
    return warc.resolve_revisits(warc.read_warc(spark, warc_dir)).select(
        *("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"),
        *("n_segments", "problem"),
    )


def fit_quality_model(docs: DataFrame, data_dir: str) -> quality.QualityModel:
    """Train a quality classifier on ``docs`` with the non-held-out labels in ``data_dir``."""
    labels = read_corpus(docs.sparkSession, data_dir, "labels")
    return quality.train_quality_model(docs, labels.filter(~is_held_out()))


def pack(docs: DataFrame) -> DataFrame:
    """Pack documents with the production tokenizer. The result includes the token ids."""
    return packing.pack_documents(docs, resolve_tokenizer_path(TOKENIZER), END_ID)

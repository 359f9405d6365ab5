"""Tests for the corpus queries against their reference SQL, and end-to-end pipeline tests."""

from __future__ import annotations

import struct
import zlib

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from moodwire.llm import __main__ as command_line
from moodwire.llm import queries, queries_sql
from moodwire.llm.corpus import SCHEMAS
from moodwire.storage.scratch import materialize
from tests.builders import make_arrow_table
from tests.compare import assert_same_rows
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    generate_text,
)

SQL_BY_QUERY = {
    queries.repeated_passages: queries_sql.REPEATED_PASSAGES,
    queries.near_duplicates: queries_sql.NEAR_DUPLICATES,
    queries.exact_duplicates: queries_sql.EXACT_DUPLICATES,
}


def write_corpus(corpus_dir, **tables: list) -> str:
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            corpus_dir / f"{name}.parquet",
        )
    return str(corpus_dir)


@pytest.fixture
def losses(spark, monkeypatch) -> None:
    """Simulate losing every executor by dropping all shuffle output after each Parquet write."""
    writer_class = type(spark.range(0).write)
    original_write = writer_class.parquet
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()

    def write_and_drop_shuffle_output(writer, path: str) -> None:
        original_write(writer, path)
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    monkeypatch.setattr(writer_class, "parquet", write_and_drop_shuffle_output)


@pytest.mark.usefixtures("as_if_large", "losses")
@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_sql_without_broadcasts_and_with_executor_loss(
    spark, sample_dir, query
):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(SQL_BY_QUERY[query])
        result = query(spark, sample_dir)
        assert result.columns == expected.columns
        assert_same_rows(result, expected.fetchall())


def test_each_stage_drops_only_its_target_documents(spark, tmp_path):
    # All texts are synthetic; low-quality documents have symbols inserted between their words.
    high_quality = {n: generate_text(n, 200) for n in range(100, 160)}
    item = generate_text(0, 30)
    low_quality = {
        n: generate_text(n, 200).replace(" ", " ## ") for n in range(200, 230)
    }
    injected = {
        300: high_quality[100],
        301: replace_random_words(high_quality[101], 0, 2),
        302: f"{generate_text(1, 99)} {item}",
    }
    labels = [(n, int(n in high_quality), 0) for n in high_quality | low_quality] + [
        (n, 1, 0) for n in range(1, 9)
    ]
    corpus_dir = write_corpus(tmp_path, labels=labels, benchmark=[(1, item)])
    edge_cases = [row for row in EDGE_CASE_ROWS if row[0] in (None, 1, 2, 5, 7)]
    docs = documents(
        spark, [*(high_quality | low_quality | injected).items(), *edge_cases]
    )

    *filters, (_, pack) = corpus_pipeline.STAGES
    ids = {*high_quality, *low_quality, *injected, 1, 2, 5, 7}
    for (name, stage), dropped_ids in zip(
        filters, [set(low_quality), {2, 300}, {301}, {302}], strict=True
    ):
        filtered_df = materialize(stage(spark, docs, corpus_dir), name)
        docs, ids, columns = filtered_df, ids - dropped_ids, docs.columns
        assert filtered_df.columns == columns
        assert {
            row.doc_id for row in filtered_df.select("doc_id").collect()
        } == ids, name
    assert docs.count() == len(ids)
    assert {
        row.doc_id for row in pack(spark, docs, corpus_dir).select("doc_id").collect()
    } == ids


def test_pipeline_runs_on_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []


def test_cli_writes_output_under_query_name(spark, tmp_path, output, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda _name: spark)
    # The conversation is synthetic.
    turns = [(1, 0, "user", "Hi"), (2, 0, "user", "Hi"), (2, 1, "assistant", "Hello")]
    corpus_dir = write_corpus(tmp_path, conversations=turns)
    command_line.main(["chat_transcripts", "--tables", corpus_dir, "--output", output])
    output_df = spark.read.parquet(f"{output}/chat_transcripts")
    assert_same_rows(output_df["conv_id", "n_turns"], [(2, 2)])


def test_packing_sharding_and_archiving_manifests(spark, tmp_path):
    pages = [(1, None, "abc"), (2, None, "abc")]
    corpus_dir = write_corpus(tmp_path, documents=[(7, "!")], pages=pages)
    # "!" has token id 0, and the digest is the well-known SHA-1 of "abc" in base32.
    ids_crc = zlib.crc32(struct.pack("<2I", 0, 1))
    sha1 = "VGMT4NSHA2AWVOR6EVYXQUGCNSONBWE5"
    assert_same_rows(
        queries.packed_pieces(spark, corpus_dir), [(7, 0, 2, ids_crc, 2, 0, 0)]
    )
    manifest_row = (7, 2, zlib.crc32(b"!"), "bytes", 0, 0, None)
    assert_same_rows(queries.shard_manifest(spark, corpus_dir), [manifest_row])
    records = [
        (1, 3, sha1, "response", None, 1, None),
        (2, 3, sha1, "revisit", 1, 1, None),
    ]
    assert_same_rows(queries.archived_pages(spark, corpus_dir), records)

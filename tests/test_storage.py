"""Test keyed tables, incremental loads and scratch directories."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from moodwire.functions.times import epoch_micros
from moodwire.operators.emotion import merge_summaries
from moodwire.operators.scoring import Lexicon
from moodwire.plans import stores, stores_sql
from moodwire.settings import COMPACTION_BYTES
from moodwire.sources.tables import Tables
from moodwire.storage import keyed_table
from moodwire.storage.keyed_table import TableSpec
from moodwire.storage.scratch import new_scratch_dir, get_shared_dir
from moodwire.storage.spans import LoadRange
from tests.builders import at, make_df, payload
from tests.compare import assert_same_rows, run_duckdb_query

COUNTS_SPEC = TableSpec("counts", "key bigint, n bigint", ("key",))


@pytest.fixture
def add(spark, output):
    """Return a function that reopens the table and merges one batch of counts into it."""

    def merge_batch(batch_id: int, *rows: tuple) -> None:
        updates_df = make_df(spark, COUNTS_SPEC.schema, list(rows)).coalesce(1)
        table = COUNTS_SPEC.open(spark, output)
        table.merge(
            LoadRange.of_batch(batch_id),
            updates_df,
            lambda df: merge_summaries(df, ["key"]),
        )

    return merge_batch


def between(start: datetime, end: datetime) -> LoadRange:
    return LoadRange(epoch_micros(start), epoch_micros(end))


def test_merge_upserts_idempotently(spark, add, output):
    assert_same_rows(COUNTS_SPEC.read(spark, output), [])
    add(0, (1, 1), (2, 1))
    snapshot_df = COUNTS_SPEC.read(spark, output)
    add(1, (2, 5), (3, 1))
    add(0, (1, 1), (2, 1))

    assert_same_rows(COUNTS_SPEC.read(spark, output), [(1, 1), (2, 6), (3, 1)])
    assert_same_rows(snapshot_df, [(1, 1), (2, 1)])


def test_only_files_with_changed_keys_are_rewritten(spark, add, configure, output):
    configure({COMPACTION_BYTES.name: 0})
    add(0, (1, 1), (9, 1))
    initial_files = set(COUNTS_SPEC.read(spark, output).inputFiles())
    add(1, (4, 1), (5, 1))
    add(2, (5, 1))

    assert initial_files < set(COUNTS_SPEC.read(spark, output).inputFiles())
    assert_same_rows(COUNTS_SPEC.read(spark, output), [(1, 1), (4, 1), (5, 2), (9, 1)])


def test_obsolete_files_are_safe_to_delete_after_concurrent_commit(spark, add, output):
    add(0, (1, 1))
    add(1, (1, 1))
    stale_table = COUNTS_SPEC.open(spark, output)
    add(2, (1, 1))

    first_commit_file, first_data_file = stale_table.obsolete_files()
    for path in (first_commit_file, first_data_file):
        Path(path).unlink()
    add(0, (1, 1))
    assert_same_rows(COUNTS_SPEC.read(spark, output), [(1, 3)])


def test_small_files_are_compacted(spark, add, configure, output, monkeypatch):
    monkeypatch.setattr(keyed_table, "MAX_SMALL_FILES", 2)
    configure({COMPACTION_BYTES.name: 5000})
    large_batch = [(-n, n) for n in range(3000)]
    add(0, *large_batch)
    initial_files = set(COUNTS_SPEC.read(spark, output).inputFiles())
    for batch_id in range(1, 8):
        add(batch_id, (batch_id, 1))
    df = COUNTS_SPEC.read(spark, output)
    assert initial_files < set(df.inputFiles()) and len(df.inputFiles()) <= 4
    assert_same_rows(df, large_batch + [(n, 1) for n in range(1, 8)])


def test_timestamps_are_written_with_parquet_statistics_in_new_session(spark, output):
    spec = TableSpec("times", "time timestamp", ("time",))
    session = spark.newSession()
    df = make_df(session, spec.schema, [(at(),)])
    spec.open(session, output).replace_where(LoadRange.of_batch(0), F.lit(True), df)
    [path] = Path(output).rglob("part-*.parquet")
    assert pq.read_metadata(path).row_group(0).column(0).statistics.min == at()


@pytest.mark.parametrize("n_days", [1, 10])
def test_recent_story_upsert_write_volume_is_independent_of_history_size(
    spark, configure, lexicon, output, n_days
):
    configure(
        {
            COMPACTION_BYTES.name: 0,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    configure({"spark.sql.shuffle.partitions": n_days})
    store = stores.CURRENT_STORIES
    companies = [f"C{n}" for n in range(20)]

    def load(start_day: int, end_day: int, lag: int) -> None:
        days = range(start_day, end_day)
        rows = [
            (f"{c}{d}", c, at(days=d), "", f"l/{d - lag}")
            for d in days
            for c in companies
        ]
        load_range = between(at(days=start_day), at(days=end_day))
        store.load(make_df(spark, "news_items", rows), lexicon, output, load_range)

    load(0, n_days, lag=0)
    initial_files = set(store.table.read(spark, output).inputFiles())
    load(n_days, n_days + 1, lag=1)
    new_files = set(store.table.read(spark, output).inputFiles()) - initial_files
    assert spark.read.parquet(*new_files).count() == len(companies)


def test_replace_where_keeps_rows_where_predicate_is_null(spark, add, output):
    add(0, (1, None), (2, 1), (3, 2))
    table = COUNTS_SPEC.open(spark, output)
    table.replace_where(
        LoadRange.of_batch(1),
        F.col("n") > 1,
        make_df(spark, COUNTS_SPEC.schema, [(4, 4)]),
    )
    assert_same_rows(table.read(), [(1, None), (2, 1), (4, 4)])


def test_missing_returns_gaps_between_loaded_ranges(spark, add, output):
    for batch_id in (5, 1, 2):
        add(batch_id)
    table = COUNTS_SPEC.open(spark, output)
    assert table.missing(LoadRange(0, 9)) == [
        LoadRange(0, 1),
        LoadRange(3, 5),
        LoadRange(6, 9),
    ]
    assert table.missing(LoadRange(2, 4)) == [LoadRange(3, 4)]
    assert table.missing(LoadRange(1, 3)) == []


def test_concurrent_write_is_rejected(spark, add, output):
    stale_table = COUNTS_SPEC.open(spark, output)
    add(0, (1, 1))
    with pytest.raises(FileExistsError):
        stale_table.replace_where(
            LoadRange.of_batch(1),
            F.lit(False),
            make_df(spark, COUNTS_SPEC.schema, [(2, 2)]),
        )
    assert_same_rows(COUNTS_SPEC.read(spark, output), [(1, 1)])


@pytest.mark.parametrize(
    ("store", "source", "sql"),
    [
        (stores.DAILY_EMOTION, "statuses", stores_sql.DAILY_EMOTION_MERGE),
        (stores.CURRENT_STATUSES, "statuses", stores_sql.POST_STORE_UPSERT),
        (stores.POST_ARCHIVE, "status_payloads", stores_sql.POST_DELETIONS_APPLY),
        (stores.CURRENT_STORIES, "news_items", stores_sql.NEWS_STORY_UPSERT),
    ],
    ids=["daily_emotion", "statuses", "archive", "stories"],
)
def test_incremental_loads_are_atomic_idempotent_and_order_independent(
    spark, awkward_dir, output, fail_commit, store, source, sql
):
    tables = Tables(spark, awkward_dir)
    lexicon = Lexicon.last_wins(tables["lexicon"])

    def load(start: datetime, end: datetime) -> None:
        store.load(tables[source], lexicon, output, between(start, end))

    load(at(hours=1), at(days=1, hours=1))
    rows_before_failure = store.table.read(spark, output).collect()
    fail_commit(output, 1)
    with pytest.raises(OSError, match="stopped before the commit"):
        load(at(), at(days=30))
    assert_same_rows(store.table.read(spark, output), rows_before_failure)

    load(at(), at(days=30))
    load(at(), at(days=2))
    stored_df = store.table.read(spark, output)
    if "deleted" in stored_df.columns:
        stored_df = stored_df.filter("not deleted")
    assert_same_rows(
        stored_df.drop("deleted", "news_id"), run_duckdb_query(sql, awkward_dir)
    )


def test_deleted_post_is_stored_as_tombstone_without_text(spark, lexicon, output):
    payloads = [payload(), '{"delete": {"status": {"id_str": "1"}}}', payload()]
    payloads_df = make_df(
        spark,
        "status_payloads",
        [(n, at(days=n), text) for n, text in enumerate(payloads)],
    )
    archive_df = stores.POST_ARCHIVE.backfill(
        payloads_df, lexicon, output, increments=3
    )
    assert_same_rows(archive_df, [("1", 1, None, 0, True)])


def test_stories_without_link_are_quarantined_once(spark, awkward_dir, lexicon, output):
    for increments in (2, 3):
        news_df = Tables(spark, awkward_dir)["news_items"]
        stores.CURRENT_STORIES.backfill(news_df, lexicon, output, increments)
    quarantine_df = spark.read.parquet(f"{output}/quarantine")
    assert_same_rows(quarantine_df.select("news_id"), [("n05",), ("n06",)])


def test_scratch_dirs_are_unique_and_under_shared_dir(spark):
    paths = {new_scratch_dir(spark, "job") for _ in range(2)}
    assert len(paths) == 2 and all(p.startswith(get_shared_dir(spark)) for p in paths)


def test_get_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))

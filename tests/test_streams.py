"""Test that streaming results do not depend on batch boundaries, input order or restarts."""

from __future__ import annotations

import os
import random
import shutil
import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from moodwire.models.naive_bayes import NaiveBayes
from moodwire.operators.mentions import WatchList
from moodwire.operators.scoring import Lexicon
from moodwire.settings import COMPACTION_BYTES, MAX_BATCH_BYTES
from moodwire.sources.payloads import follow_json_lines
from moodwire.sources.tables import Tables, read_table_stream
from moodwire.streaming import (
    companies,
    companies_sql,
    posts,
    posts_sql,
    raw_posts,
    reloading,
    reloading_sql,
    totals,
    totals_sql,
    windows,
    windows_sql,
)
from tests import awkward, brute_force
from tests.builders import (
    at,
    rss_with_descriptions,
    entries,
    make_df,
    write_landing_file,
    message,
    payload,
    status,
)
from tests.compare import assert_same_rows, run_duckdb_query


def every_entry(tables: Tables) -> list:
    return [Lexicon.summed(tables["lexicon"])]


def last_entry(tables: Tables) -> list:
    return [Lexicon.last_wins(tables["lexicon"])]


def watch_list(tables: Tables) -> list:
    return [WatchList(tables["companies"]), *last_entry(tables)]


@dataclass(frozen=True)
class Job:
    """A streaming job's start function, dependencies, output reader and expected result."""

    start: Callable
    needs: Callable[[Tables], list]
    read: Callable
    expected: str | Callable[[str], list]
    inputs: tuple[str, ...] = ("statuses",)
    commits_per_batch: int = 1

    def run(self, tables: Tables, landing_dir: Path, output: str) -> None:
        streams = [
            read_table_stream(tables.spark, name, str(landing_dir / name))
            for name in self.inputs
        ]
        self.start(*streams, *self.needs(tables), output).awaitTermination()

    def check(self, tables: Tables, output: str) -> None:
        if callable(self.expected):
            expected = self.expected(tables.folder)
        else:
            expected = run_duckdb_query(self.expected, tables.folder)
        assert_same_rows(self.read(tables.spark, output), expected)


STREAM_TEST_CASES = [
    Job(
        totals.start_total,
        every_entry,
        totals.read_total,
        totals_sql.POST_STREAM_SENTIMENT,
    ),
    Job(
        totals.start_batch_log,
        every_entry,
        totals.BATCH_LOG.read,
        totals_sql.STREAM_RUNNING_TOTAL,
    ),
    Job(
        totals.start_daily_totals,
        every_entry,
        totals.read_daily_totals,
        totals_sql.LANDED_STREAM_SENTIMENT,
        inputs=("status_payloads",),
    ),
    Job(
        totals.start_state_emotion,
        last_entry,
        totals.read_state_emotion,
        totals_sql.STREAM_MESSAGE_EMOTION,
        inputs=("post_messages",),
    ),
    Job(
        posts.start_clean_posts,
        lambda _: [],
        posts.read_clean_posts,
        posts_sql.STREAM_CLEAN_POSTS,
        commits_per_batch=0,
    ),
    Job(
        posts.start_batch_scores,
        every_entry,
        posts.read_batch_scores,
        posts_sql.STREAM_SCORED_POSTS,
    ),
    Job(
        posts.start_distinct_posts,
        last_entry,
        posts.DISTINCT_POSTS.read,
        posts_sql.STREAM_DISTINCT_POSTS,
    ),
    Job(
        posts.start_classified_posts,
        lambda tables: [NaiveBayes.train(tables["labeled_posts"])],
        posts.read_classified_posts,
        posts_sql.STREAM_CLASSIFIED_POSTS,
    ),
    Job(
        windows.start_hourly_emotion,
        last_entry,
        windows.HOURLY_EMOTION.read,
        windows_sql.STREAM_HOURLY_EMOTION,
        commits_per_batch=2,
    ),
    Job(
        windows.start_hashtag_windows,
        last_entry,
        windows.HASHTAG_WINDOWS.read,
        windows_sql.STREAM_SLIDING_HASHTAGS,
    ),
    Job(
        windows.start_author_sessions,
        last_entry,
        windows.AUTHOR_SESSIONS.read,
        windows_sql.STREAM_AUTHOR_SESSIONS,
    ),
    Job(
        companies.start_alerts,
        watch_list,
        companies.ALERTS.read,
        companies_sql.STREAM_COMPANY_ALERTS,
        commits_per_batch=2,
    ),
    Job(
        companies.start_story_days,
        every_entry,
        companies.STORY_DAYS.read,
        brute_force.story_days,
        inputs=("feed_fetches",),
    ),
    Job(
        companies.start_tied_posts,
        watch_list,
        companies.POST_NEWS_MATCHES.read,
        companies_sql.STREAM_POST_LATEST_NEWS,
        inputs=("statuses", "news_items"),
        commits_per_batch=2,
    ),
    Job(
        reloading.start_reloaded_scores,
        lambda tables: [
            tables["lexicon"],
            *map(tables.path, ["lexicon_files", "lexicon_uploads"]),
        ],
        reloading.read_reloaded_scores,
        reloading_sql.RELOADED_SCORES,
    ),
    Job(
        raw_posts.start_raw_scoring,
        every_entry,
        raw_posts.RAW_BATCH_LOG.read,
        totals_sql.RAW_BATCH_LOG,
        inputs=("status_payloads",),
        commits_per_batch=5,
    ),
]


def write_shuffled_landing_files(
    landing_dir: Path, job: Job, seed: int, n_files: int
) -> None:
    for name in job.inputs:
        rows = random.Random(seed).sample(
            awkward.TABLES[name], len(awkward.TABLES[name])
        )
        for file_index in range(n_files):
            write_landing_file(landing_dir / name, name, rows[file_index::n_files])


def stop_in_mid_batch(
    job: Job, tables: Tables, folder: Path, fail_commit: Callable
) -> None:
    output = str(folder / "output")
    write_shuffled_landing_files(folder, job, seed=1, n_files=3)
    write_landing_file(folder / job.inputs[0], job.inputs[0], [])
    if job.commits_per_batch:
        fail_commit(output, 2 * job.commits_per_batch)
        with pytest.raises(StreamingQueryException, match="stopped before the commit"):
            job.run(tables, folder, output)
    job.run(tables, folder, output)
    job.check(tables, output)


def hand_over_a_batch_twice(job: Job, tables: Tables, folder: Path) -> None:
    output = str(folder / "output")
    commit_log = folder / "output" / "checkpoint" / "commits"
    write_shuffled_landing_files(folder, job, seed=2, n_files=2)
    job.run(tables, folder, output)
    # Delete the last batch's commit log entry so Spark treats it as incomplete and replays it.
    for name in ("1", ".1.crc", "1.crc", ".1.crc.crc"):
        (commit_log / name).unlink(missing_ok=True)
    job.run(tables, folder, output)
    assert (commit_log / "1").exists()
    job.check(tables, output)


@pytest.fixture(scope="module")
def trials(spark, spark_as_if_large, awkward_dir, tmp_path_factory, fail_commit):
    """Run the failure recovery and batch replay scenarios for every job, one file per batch.

    The scenarios run concurrently because jobs this small spend most of their time waiting.
    """
    default_tables = Tables(spark.newSession(), awkward_dir)
    large_tables = Tables(spark_as_if_large, awkward_dir)
    for tables in (default_tables, large_tables):
        tables.spark.conf.set(MAX_BATCH_BYTES.name, "1")
    make_temp_dir = tmp_path_factory.mktemp
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {
            job: (
                pool.submit(
                    stop_in_mid_batch,
                    job,
                    default_tables,
                    make_temp_dir("stop"),
                    fail_commit,
                ),
                pool.submit(
                    hand_over_a_batch_twice, job, large_tables, make_temp_dir("twice")
                ),
            )
            for job in STREAM_TEST_CASES
        }


@pytest.mark.parametrize("job", STREAM_TEST_CASES, ids=lambda job: job.start.__name__)
def test_output_is_unaffected_by_input_order_restarts_and_batch_replay(trials, job):
    for future in trials[job]:
        future.result()


@pytest.fixture
def deliver(spark, tmp_path, output):
    """Return a helper that writes one landing file of statuses and runs a stream to completion."""

    def write_and_run(
        rows: list, start_query: Callable, *dependencies: object, **options: object
    ) -> None:
        write_landing_file(tmp_path / "landing", "statuses", rows)
        statuses = read_table_stream(spark, "statuses", str(tmp_path / "landing"))
        start_query(statuses, *dependencies, output, **options).awaitTermination()

    return write_and_run


def test_total_is_published_after_every_batch(spark, deliver, lexicon, output):
    assert_same_rows(totals.read_total(spark, output), [(0, 0, 0)])
    retweet = status(3, "bad", retweeted_status_id=1)
    without_place = status(4, "bad", place=None)
    for batch, expected_total in [
        ([status(1), status(2, "love", lang="en")], (1, 1, 5)),
        ([retweet, without_place, status(5, "nothing here")], (2, 1, 5)),
        ([status(1), status(6, "loss")], (4, 3, 8)),
    ]:
        deliver(batch, totals.start_total, lexicon)
        assert_same_rows(spark.read.parquet(f"{output}/total"), [expected_total])


def test_file_with_month_old_mtime_is_processed_after_restart(
    spark, lexicon, tmp_path, output
):
    landing_dir = tmp_path / "landing"
    for file_index, days_ago in enumerate([0, 30, 0]):
        write_landing_file(landing_dir, "statuses", [status(file_index)])
        mtime = time.time() - timedelta(days_ago).total_seconds()
        os.utime(landing_dir / f"part-{file_index}.parquet", (mtime, mtime))
        statuses = read_table_stream(spark, "statuses", str(landing_dir))
        totals.start_total(statuses, lexicon, output).awaitTermination()
    assert_same_rows(totals.read_total(spark, output), [(3, 3, 15)])


@pytest.mark.parametrize("part", ["batch_log", "checkpoint"])
def test_orphaned_table_or_checkpoint_is_rejected(
    spark, deliver, lexicon, tmp_path, part
):
    deliver([status(1)], totals.start_batch_log, lexicon)
    shutil.copytree(tmp_path / "output" / part, tmp_path / "elsewhere" / part)
    write_landing_file(tmp_path / "landing", "statuses", [status(2)])
    statuses = read_table_stream(spark, "statuses", str(tmp_path / "landing"))
    with pytest.raises(
        (RuntimeError, StreamingQueryException), match="do not belong together"
    ):
        totals.start_batch_log(
            statuses, lexicon, str(tmp_path / "elsewhere")
        ).awaitTermination()


def test_live_stream_keeps_running_on_ten_second_trigger(
    spark, lexicon, tmp_path, output
):
    write_landing_file(tmp_path / "landing", "statuses", [status(1)])
    statuses = read_table_stream(spark, "statuses", str(tmp_path / "landing"))
    query = totals.start_total(statuses, lexicon, output, live=True)
    try:
        deadline = time.monotonic() + 60
        while query.lastProgress is None and time.monotonic() < deadline:
            time.sleep(0.1)
        assert not query.awaitTermination(1)
        assert query.status["message"] == "Waiting for next trigger"
    finally:
        query.stop()
    assert_same_rows(totals.read_total(spark, output), [(1, 1, 5)])


@pytest.mark.parametrize(("max_rows", "n_printed"), [(None, 30), (2, 2)])
def test_scores_are_printed_up_to_max_rows(
    deliver, lexicon, capsys, max_rows, n_printed
):
    batch = [status(n, "love gain" if n < 30 else "x") for n in range(40)]
    deliver(batch, posts.start_printing_scores, lexicon, max_rows=max_rows)
    stdout = capsys.readouterr().out
    assert (
        "30 scored posts" in stdout
        and stdout.count("\tes\t5\t'love gain'") == n_printed
    )


@pytest.fixture
def quick_triggers(monkeypatch):
    """Make live streams poll for new files immediately instead of every ten seconds."""
    original_trigger = DataStreamWriter.trigger

    def patched_trigger(writer: DataStreamWriter, **kwargs: object) -> DataStreamWriter:
        return (
            original_trigger(writer, **kwargs) if "availableNow" in kwargs else writer
        )

    monkeypatch.setattr(DataStreamWriter, "trigger", patched_trigger)


@pytest.mark.usefixtures("quick_triggers")
def test_any_later_status_closes_hourly_window_and_bounded_run_flushes_final_window(
    spark, deliver, lexicon, tmp_path, output
):
    watched_companies = WatchList(make_df(spark, "companies", [("ACME",), ("BOLT",)]))
    alert = ("ACME", at(), 3, 2, -3)
    last_alert = ("BOLT", at(hours=6), 2, 2, -6)
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    statuses = read_table_stream(spark, "statuses", str(landing_dir))
    query = companies.start_alerts(
        statuses, watched_companies, lexicon, output, live=True
    )
    try:
        for minute, texts, expected_alerts in [
            (0, ["bad acme bolt"] * 2, []),
            (59, ["good acme bolt", "good bolt"], []),
            (300, ["about nobody"], [alert]),
            (360, ["bad bolt"] * 2, [alert]),
        ]:
            write_landing_file(
                landing_dir,
                "statuses",
                [status(minute, text, at(minutes=minute)) for text in texts],
            )
            query.processAllAvailable()
            assert_same_rows(companies.ALERTS.read(spark, output), expected_alerts)
    finally:
        query.stop()
    for _ in range(2):
        deliver([], companies.start_alerts, watched_companies, lexicon)
        assert_same_rows(companies.ALERTS.read(spark, output), [alert, last_alert])


def test_story_moved_to_earlier_day_is_retracted_with_original_score(
    spark, lexicon, tmp_path, output
):
    revised_lexicon = Lexicon.summed(make_df(spark, "lexicon", entries(("good", 1))))
    first_batch = [
        (1, "ACME", at(days=1), rss_with_descriptions("good", "loss")),
        (2, "ACME", at(), "<rss>"),
    ]
    for rows, batch_lexicon in [
        (first_batch, lexicon),
        ([(3, "ACME", at(), rss_with_descriptions("good"))], revised_lexicon),
    ]:
        write_landing_file(tmp_path / "landing", "feed_fetches", rows)
        fetches = read_table_stream(spark, "feed_fetches", str(tmp_path / "landing"))
        companies.start_story_days(fetches, batch_lexicon, output).awaitTermination()

    expected = [("ACME", at().date(), 1, 1, 4), ("ACME", at(days=1).date(), 1, 1, -2)]
    assert_same_rows(companies.STORY_DAYS.read(spark, output), expected)
    assert_same_rows(
        spark.read.parquet(f"{output}/quarantine").select("feed_id"), [(2,)]
    )


def test_late_posts_are_routed_to_side_output(spark, deliver, lexicon, output):
    batch = [
        status(1, received_at=at(hours=1)),
        status(2, received_at=at(hours=1, microseconds=1)),
    ]
    deliver(batch, windows.start_hourly_emotion, lexicon)
    late_df = spark.read.parquet(f"{output}/late_posts")
    assert_same_rows(late_df["status_id", "text", "batch_id"], [(2, "good gain", 0)])


def test_json_lines_are_streamed_and_malformed_records_are_quarantined(
    spark, lexicon, tmp_path, output
):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    (landing_dir / "0.json").write_text(
        "\n".join([payload(), "{cut off", payload(place=None)])
    )
    lines = follow_json_lines(spark, str(landing_dir))
    totals.start_daily_totals(lines, lexicon, output).awaitTermination()

    assert_same_rows(
        totals.read_daily_totals(spark, output).drop("arrival_day"), [(3, 2, 1, 5)]
    )
    assert_same_rows(
        spark.read.parquet(f"{output}/quarantine").select("payload"), [("{cut off",)]
    )


def test_raw_lines_are_parsed_leniently_into_clean_posts(spark, awkward_dir):
    rows = posts.landed_clean_posts(spark, awkward_dir).collect()
    with_place = (
        "1",
        "good gain",
        2,
        10,
        "es",
        ["", "A", "a"],
        False,
        "United States",
        "TX",
        "Austin",
    )
    without_place = ("1", "café 🙂 bad", 2, 10, "es", ["", "A", "a"], False, "", "", "")
    assert len(rows) == 12 and with_place in rows and without_place in rows


def test_messages_with_schema_mismatch_are_quarantined(
    spark, lexicon, tmp_path, output
):
    rows = [(1, at(), "1", message()), (2, at(), "1", message(lang=7))]
    write_landing_file(tmp_path / "landing", "post_messages", rows)
    messages = read_table_stream(spark, "post_messages", str(tmp_path / "landing"))
    totals.start_state_emotion(messages, lexicon, output).awaitTermination()
    quarantine_df = spark.read.parquet(f"{output}/quarantine")
    assert_same_rows(quarantine_df["msg_value", "reason"], [(message(lang=7), "lang")])


@pytest.mark.usefixtures("quick_triggers")
def test_running_stream_reloads_each_new_valid_lexicon(spark, tmp_path, output):
    landing_dir, files_dir, uploads_dir = (
        tmp_path / name for name in ("landing", "files", "uploads")
    )
    landing_dir.mkdir()
    inputs = read_table_stream(spark, "statuses", str(landing_dir)), make_df(
        spark, "lexicon", entries()
    )
    query = reloading.start_reloaded_scores(
        *inputs, str(files_dir), str(uploads_dir), output, live=True
    )
    try:
        for hour, uploaded_files in enumerate(
            [
                {},
                {"b.txt": "good\t1", "a.txt": "good\t9\ngood\t2"},
                {"bad.txt": "good\tnine", "empty.txt": ""},
            ]
        ):
            if uploaded_files:
                write_landing_file(
                    files_dir, "lexicon_files", list(uploaded_files.items())
                )
                upload_rows = [
                    (10 * hour + n, at(hours=hour), name)
                    for n, name in enumerate(uploaded_files)
                ]
                write_landing_file(uploads_dir, "lexicon_uploads", upload_rows)
            write_landing_file(
                landing_dir, "statuses", [status(hour, "good", at(hours=hour))]
            )
            query.processAllAvailable()
    finally:
        query.stop()
    scores_df = reloading.read_reloaded_scores(spark, output)[
        "status_id", "word_list", "sentiment"
    ]
    assert_same_rows(scores_df, [(0, None, 3), (1, "a.txt", 2), (2, "a.txt", 2)])


def test_late_news_rewrites_only_files_with_affected_posts(
    spark, configure, lexicon, tmp_path, output
):
    configure(
        {
            COMPACTION_BYTES.name: 0,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    watched_companies = WatchList(make_df(spark, "companies", [("ACME",), ("BOLT",)]))

    def run_and_list_files(**rows_by_table: list) -> set[str]:
        for name, rows in rows_by_table.items():
            write_landing_file(tmp_path / name, name, rows)
        streams = [
            read_table_stream(spark, name, str(tmp_path / name))
            for name in rows_by_table
        ]
        companies.start_tied_posts(
            *streams, watched_companies, lexicon, output
        ).awaitTermination()
        return set(companies.POST_NEWS_MATCHES.read(spark, output).inputFiles())

    files_before = run_and_list_files(
        statuses=[status(n, "acme", at(days=n)) for n in range(80)], news_items=[]
    )
    news = [("late", "ACME", at(days=3)), ("new", "BOLT", at(days=79))]
    files_after = run_and_list_files(statuses=[], news_items=news)
    assert len(files_before) >= 8 and len(files_before - files_after) == 1
    matches_df = companies.POST_NEWS_MATCHES.read(spark, output)
    assert_same_rows(
        matches_df["status_id", "news_id"], [(n, {3: "late"}.get(n)) for n in range(80)]
    )

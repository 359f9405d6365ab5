"""Test the jobs end to end through the command-line interface."""

from __future__ import annotations

import json
import logging
from inspect import signature
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from moodwire import cli
from moodwire.cli.commands import COMMANDS
from moodwire.operators.posts import POST_FIELDS
from moodwire.plans.company_posts_sql import COMPANY_DAILY_SENTIMENT
from moodwire.plans.post_emotion_sql import LANGUAGE_EMOTION
from moodwire.plans.stores_sql import DAILY_EMOTION_MERGE
from moodwire.storage.outputs import read_validated_table
from moodwire.streaming.totals import read_total
from tests import awkward
from tests.builders import rss_with_descriptions, write_landing_file, payload, status
from tests.compare import assert_matches_sql, assert_same_rows, run_duckdb_query


@pytest.fixture
def run(spark, awkward_dir, output, monkeypatch):
    """Run a command in the test session. ``@name`` expands to the path of an edge-case table."""
    monkeypatch.setattr(cli, "build_session", lambda _name: spark)

    def run_command(command: str) -> None:
        args = [
            f"{awkward_dir}/{arg[1:]}.parquet" if arg[0] == "@" else arg
            for arg in command.split()
        ]
        cli.main([*args, "--output", output])

    return run_command


@pytest.fixture
def written(spark, output):
    return lambda table: spark.read.parquet(f"{output}/{table}")


@pytest.fixture
def checked(spark, output):
    return lambda table: read_validated_table(spark, output, table)


@pytest.fixture
def word_list(tmp_path) -> Path:
    path = tmp_path / "list.tsv"
    path.write_text("good\t1\ngood\t3\nloss\t-2\n")
    return path


@pytest.mark.parametrize("name", COMMANDS)
def test_each_command_has_help_and_matches_job_signature(name, capsys):
    signature(COMMANDS[name].job).bind(**COMMANDS[name].options)
    with pytest.raises(SystemExit, match="0"):
        cli.main([name, "--help"])
    assert "--output" in capsys.readouterr().out


def test_news_sentiment_filters_by_company_and_accepts_text_word_list(
    run, written, tmp_path
):
    (tmp_path / "words.txt").write_text("good\t3\nloss\t-2\n")
    run(
        f"news-sentiment --input @feed_fetches --word-list {tmp_path}/words.txt --company ACME"
    )
    assert_same_rows(written("company_totals"), [("ACME", 9, 5, 5)])


def test_malformed_word_list_exits_before_writing_output(run, tmp_path, output):
    (tmp_path / "words.txt").write_text("good\t3\nloss\n")
    with pytest.raises(SystemExit, match=r"bad lines: \[2\]"):
        run(f"import-word-list --input {tmp_path}/words.txt")
    assert not Path(output).exists()


@pytest.mark.parametrize(
    ("options", "complaint"),
    [
        ("--input @nowhere --arrived 2015-06-01 2015-06-02", "does not exist"),
        (
            "--input @feed_fetches --arrived 2015-06-01 2015-06-02",
            "lacks description, link",
        ),
        ("--input @news_items --arrived 2015-06-02 2015-06-01", "START before its END"),
        ("--input @news_items --arrived 2015-06-01 9999-01-01", "END that has passed"),
    ],
)
def test_rejects_options_that_would_lose_data(run, output, options, complaint):
    with pytest.raises(SystemExit, match=complaint):
        run(f"load-stories --word-list @lexicon {options}")
    assert not Path(output).exists()


def test_company_emotion_filters_by_company(run, written):
    inputs = "--input @statuses --companies @companies --word-list @lexicon"
    run(f"company-emotion {inputs} --company VOID")
    assert_same_rows(written("company_emotion"), [("VOID", 0, 0, 0, None, None)])


def test_score_posts_writes_all_fields_and_can_disable_language_filter(run, written):
    run("score-posts --input @statuses --word-list @lexicon --exclude-lang none")
    assert written("scored_posts").columns == [*POST_FIELDS, "sentiment"]
    assert written("scored_posts").filter("lang = 'en'").count() == 1


def test_stream_total_accepts_custom_excluded_language(spark, run, tmp_path, output):
    write_landing_file(
        tmp_path / "in", "statuses", [status(1, "love", lang="en"), status(2, "loss")]
    )
    run(f"stream-total --input {tmp_path}/in --word-list @lexicon --exclude-lang es")
    assert_same_rows(read_total(spark, output), [(1, 1, 3)])


def test_search_articles_accepts_custom_term_and_date_range(run, written):
    date_options = "--first-day 2015-06-12 --last-day 2015-06-12"
    run(f"search-articles --input @search_responses --term ACME {date_options}")
    assert_same_rows(written("matching_articles")["response_id", "doc_no"], [(0, 4)])


def test_non_json_responses_are_quarantined(run, checked):
    run("import-articles --input @search_responses")
    expected = [(3, awkward.RESPONSES[3]), (5, None)]
    assert_same_rows(checked("articles")[1]["response_id", "body"], expected)


def test_every_archived_line_is_imported_or_quarantined(run, checked):
    for _ in range(2):
        run("import-archive --input @status_payloads")
    posts_df, quarantine_df = checked("posts")
    valid_ids = [row.line_id for row in posts_df.collect()]
    rejected = [
        (line_id, text)
        for line_id, text in enumerate(awkward.PAYLOADS)
        if line_id not in valid_ids
    ]
    assert len(valid_ids) + len(rejected) == len(awkward.PAYLOADS)
    assert_same_rows(quarantine_df["line_id", "payload"], rejected)


def test_fail_on_malformed_raises_only_for_invalid_json(run, tmp_path):
    with pytest.raises(PySparkException, match="is not valid JSON"):
        run("import-archive --input @status_payloads --fail-on-malformed")
    write_landing_file(
        tmp_path / "in", "status_payloads", awkward.TABLES["status_payloads"][:17]
    )
    run(f"import-archive --input {tmp_path}/in --fail-on-malformed")


def test_posts_round_trip_through_export_and_import(run, written, checked, tmp_path):
    write_landing_file(
        tmp_path / "in",
        "statuses",
        [status(8, 'a "b" \\ \x07 é🙂', tags=["b", "", "a"])],
    )
    run(f"export-messages --input {tmp_path}/in")
    messages_df = written("messages").selectExpr(
        "1L AS message_id", "now() AS sent_at", "*"
    )
    messages_df.write.parquet(f"{tmp_path}/log")
    run(f"import-messages --input {tmp_path}/log")
    post = ("8", 'a "b" \\ \x07 é🙂', 2, 10, "es", ["", "a", "b"], False)
    assert_same_rows(checked("posts")[0], [(1, *post, "United States", "TX", "Austin")])


def test_news_export_preserves_nulls_and_import_logs_quarantine_count(
    run, output, caplog
):
    run("export-news --input @news_items")
    files = Path(output, "news_json").glob("part-*")
    records = [
        json.loads(line) for file in files for line in file.read_bytes().splitlines()
    ]
    assert len(records) == len(awkward.NEWS)
    assert {"id": "n03", "title": None, "link": "l/1", "description": None} in records

    with caplog.at_level(logging.INFO, "moodwire"):
        run(f"import-news --input {output}/news_json")
    assert "read 12, kept 10, quarantined 2" in caplog.text


def test_rerunning_a_day_overwrites_only_that_day(run, written, awkward_dir, tmp_path):
    (tmp_path / "none.txt").write_text("unused\t1")
    command = "company-days --input @statuses --news @news_items --companies @companies"
    run(f"{command} --word-list @lexicon")
    run(f"{command} --word-list {tmp_path}/none.txt --day 2015-06-02")

    sentiment_expr = (
        "CASE WHEN report_day = '2015-06-02' THEN 0 ELSE post_sentiment END"
    )
    expected_sql = f"SELECT company, report_day, n_posts, {sentiment_expr} FROM ({COMPANY_DAILY_SENTIMENT})"
    daily_df = written("company_days")[
        "company", "report_day", "n_posts", "post_sentiment"
    ]
    assert_same_rows(daily_df, run_duckdb_query(expected_sql, awkward_dir))


def test_incremental_load_and_snapshot(run, written, awkward_dir, capsys):
    for time_range in ("2015-06-01 2015-06-02T01:00+01:00", "2015-06-02 2015-07-01"):
        run(
            f"load-daily-emotion --input @statuses --word-list @lexicon --arrived {time_range}"
        )
    run("snapshot --table daily_emotion")
    assert_matches_sql(
        written("daily_emotion_snapshot"), DAILY_EMOTION_MERGE, awkward_dir
    )

    run("obsolete-files --table daily_emotion")
    assert "/data/0000000001-" in capsys.readouterr().out


def test_report_writes_named_query_result(run, written, awkward_dir):
    run(f"report --name language_emotion --tables {awkward_dir}")
    assert_matches_sql(written("language_emotion"), LANGUAGE_EMOTION, awkward_dir)


def test_score_all_commands_accept_text_word_list(run, written, word_list, tmp_path):
    write_landing_file(
        tmp_path / "in",
        "statuses",
        [status(1, "good loss", lang="en"), status(1, "none")],
    )
    run(f"score-all-posts --input {tmp_path}/in --word-list {word_list}")
    assert_same_rows(written("scored_posts")["sentiment", "passion"], [(1, 5), (0, 0)])
    run(f"score-all-news --input @news_items --word-list {word_list}")
    scores = dict(written("scored_news")["news_id", "sentiment"].collect())
    assert len(scores) == len(awkward.NEWS) and (scores["n02"], scores["n03"]) == (6, 0)


def test_import_raw_loads_directories_together_or_separately(
    run, checked, word_list, tmp_path
):
    # The truncated line and feed are synthetic.
    files = {
        "posts/day+1/é.json": f"{payload(text='Good loss')}\n{{cut\n",
        "feeds/ACME.B/7.xml": rss_with_descriptions("good", "nothing"),
        "feeds/company=A%2FB/feed_id=8/saved": rss_with_descriptions("loss"),
        "feeds/BOLT/9.xml": "<rss>",
    }
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(parents=True)
        (tmp_path / name).write_text(text)
    run(
        f"import-raw --posts {tmp_path}/posts --feeds {tmp_path}/feeds --word-list {word_list}"
    )
    run(f"import-raw --posts {tmp_path}/posts --word-list {word_list}")

    (posts_df, bad_lines_df), (news_df, bad_feeds_df) = checked("posts"), checked(
        "news"
    )
    assert_same_rows(
        posts_df["id", "city", "sentiment", "passion"], [("1", "Austin", 1, 5)]
    )
    expected = [("ACME.B", "7:0", 3), ("ACME.B", "7:1", 0), ("A/B", "8:0", -2)]
    assert_same_rows(news_df["company", "id", "sentiment"], expected)
    [line], [feed] = bad_lines_df.collect(), bad_feeds_df.collect()
    assert line.file_name.endswith("/day+1/é.json") and line.payload == "{cut"
    assert feed.file_name.endswith("/BOLT/9.xml") and feed.reason == "malformed"


def test_stream_raw_writes_posts_scores_and_running_total(
    run, written, word_list, tmp_path
):
    english_payload = payload(id=2, user={"lang": "en"})
    (tmp_path / "in").mkdir()
    for batch_index, (lines, total) in enumerate(
        [
            ([payload(), english_payload, "{cut", '{"limit": {}}'], 4),
            ([payload(text="loss")] * 3, -2),
        ]
    ):
        (tmp_path / "in" / f"{batch_index}.json").write_text("\n".join(lines))
        run(f"stream-raw --input {tmp_path}/in --word-list {word_list}")
        assert_same_rows(written("total").select("running_total"), [(total,)])
    assert (
        written("posts").columns == [*POST_FIELDS, "batch_id"]
        and written("posts").count() == 5
    )
    assert_same_rows(
        written("scored_posts")["id", "sentiment"], [("1", 4), *[("1", -2)] * 3]
    )
    assert_same_rows(written("quarantine").select("payload"), [("{cut",)])

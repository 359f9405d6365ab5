"""Test feed parsing and the feed jobs. All feeds, including malformed ones, are synthetic."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from moodwire.plans import feeds
from moodwire.sources import feed_xml
from moodwire.sources.feed_xml import parse_feed
from moodwire.sources.feeds import parse_feeds
from moodwire.storage.outputs import read_validated_table
from moodwire.streaming.companies import stream_feed_sentiment
from tests import brute_force
from tests.builders import at, rss_with_descriptions, make_df, rss
from tests.compare import assert_same_rows

FOUR_ITEM_FEED = rss(
    "<title>Bad start</title><link>l/0</link><description>good &amp; gain</description>",
    "<title>Loss</title><link>l/1</link>",
    "<title>Good</title><link>l/2</link><description>  </description>",
    "<title>Note</title><link>l/3</link><description><![CDATA[<b>love</b>]]></description>",
)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def fetches(spark):
    bodies = [
        ("ACME", FOUR_ITEM_FEED),
        ("BOLT", "<rss>"),
        ("007", rss_with_descriptions("bad")),
        ("É", rss("")),
    ]
    rows = [
        (feed_id, company, at(), body)
        for feed_id, (company, body) in enumerate(bodies, start=1)
    ]
    return make_df(spark, "feed_fetches", rows)


@pytest.mark.parametrize(
    ("body", "reason"),
    [
        (None, "empty"),
        ("", "empty"),
        (rss_with_descriptions("good")[:-2], "malformed"),
        (rss_with_descriptions("a & b"), "malformed"),
        (rss_with_descriptions("&nbsp;"), "malformed"),
        (rss_with_descriptions("good") + "junk", "malformed"),
        (rss_with_descriptions("good") + "<rss/>", "malformed"),
        ("<html><channel><item/></channel></html>", "not_a_feed"),
        ("<rss/>", None),
    ],
)
def test_reports_reason_for_body_without_entries(body, reason):
    assert parse_feed(body) == {"reason": reason, "entries": []}


@pytest.mark.parametrize(
    ("item", "description"),
    [
        ("", None),
        ("<description/>", ""),
        ("<description> \n</description>", " \n"),
        (
            "<description>&amp;amp; &#233;<![CDATA[ &amp;]]></description>",
            "&amp; é &amp;",
        ),
        (
            '<description>a <b id="1">b<i>c</i></b> d</description>',
            'a <b id="1">b<i>c</i></b> d',
        ),
        ("<dc:description>prefixed</dc:description>", "prefixed"),
        (
            "<media:description>other</media:description><description>own</description>",
            "own",
        ),
        ("<source><description>nested</description></source>", None),
    ],
)
def test_text_is_decoded_once_and_never_trimmed(item, description):
    assert parse_feed(rss(item))["entries"][0]["description"] == description


def test_atom_entry_uses_summary_and_first_alternate_link():
    links = (
        '<link rel="self" href="a"/><link href="b"/><link rel="alternate" href="c"/>'
    )
    texts = "<description>x</description><summary>y</summary>"
    body = f"<a:feed><a:entry>{links}{texts}</a:entry></a:feed>"
    assert parse_feed(body)["entries"] == [
        {"title": None, "link": "b", "description": "y"}
    ]


def test_ignores_declared_encoding_for_already_decoded_text():
    body = '<?xml version="1.0" encoding="ISO-8859-1"?>' + rss_with_descriptions("café")
    assert parse_feed(body.encode())["entries"][0]["description"] == "café"


def test_invalid_utf8_does_not_affect_other_feeds(spark):
    bodies_df = make_df(spark, "raw binary", [(b"<rss>\xff</rss>",), (b"<rss/>",)])
    parsed_df = parse_feeds(
        bodies_df.select(bodies_df["raw"].cast("string").alias("body"))
    )
    assert_same_rows(parsed_df.select("reason"), [("malformed",), (None,)])


def test_task_keeps_bounded_number_of_parsed_feeds_in_memory(spark, monkeypatch):
    class InstanceCountingFeed(dict):
        """Stub for a parsed feed that reports the live instance count in ``reason``."""

        alive = 0

        def __init__(self, body: bytes):
            type(self).alive += 1
            super().__init__(
                reason=str(self.alive), entries=[{"title": body.decode().strip()}]
            )

        def __del__(self):
            type(self).alive -= 1

    monkeypatch.setattr(feed_xml, "parse_feed", InstanceCountingFeed)
    bodies_df = spark.range(300, numPartitions=1).selectExpr(
        "id", "rpad(id, 50000, ' ') AS body"
    )
    parsed = parse_feeds(bodies_df).select("id", "entries.title", "reason").collect()
    assert [(row.id, row.title) for row in parsed] == [
        (n, [str(n)]) for n in range(300)
    ]
    assert max(int(row.reason) for row in parsed) <= 20


def test_external_entities_are_not_loaded(tmp_path):
    (tmp_path / "local.txt").write_text("private")
    doctype = f'<!DOCTYPE rss [<!ENTITY x SYSTEM "{tmp_path}/local.txt">]>'
    assert (
        parse_feed(doctype + rss_with_descriptions("&x;"))["entries"][0]["description"]
        == ""
    )


def test_sentiment_job_writes_scores_totals_and_quarantine(
    spark, fetches, lexicon, output
):
    totals_df = feeds.write_news_sentiment(fetches, lexicon, output)

    expected = [("ACME", 4, 3, 6), ("BOLT", 0, 0, 0), ("007", 1, 1, -3), ("É", 1, 0, 0)]
    assert_same_rows(totals_df, expected)
    scored_df, quarantine_df = read_validated_table(spark, output, "scored_news")
    scored_df = scored_df.filter("company = 'ACME'")
    assert_same_rows(
        scored_df["id", "sentiment"], [("1:0", 5), ("1:1", -2), ("1:2", 0), ("1:3", 3)]
    )
    assert_same_rows(
        quarantine_df["feed_id", "body", "reason"], [(2, "<rss>", "malformed")]
    )


def test_rerun_overwrites_tables_and_preserves_other_files(
    spark, fetches, lexicon, output
):
    feeds.write_news_sentiment(fetches, lexicon, output)
    Path(output, "notes.txt").write_text("keep")
    totals_df = feeds.write_news_sentiment(fetches, lexicon, output, company="007")

    assert_same_rows(totals_df, [("007", 1, 1, -3)])
    assert [
        df.count() for df in read_validated_table(spark, output, "scored_news")
    ] == [1, 0]
    assert Path(output, "notes.txt").read_text() == "keep"


def test_news_is_sorted_by_company_in_few_files_with_stable_ids(spark, fetches, output):
    first_run_rows = feeds.write_news(fetches, output).collect()

    assert_same_rows(feeds.write_news(fetches.repartition(3), output), first_run_rows)
    assert {row.company for row in first_run_rows} == {"ACME", "007", "É"}
    [path] = Path(output, "news", "outcome=kept").glob("part-*")
    assert pq.read_table(path)["company"].to_pylist() == ["007", *["ACME"] * 4, "É"]


def test_news_matches_brute_force(spark, data_dir):
    expected = [record[:-1] for record in brute_force.news(data_dir)]
    assert_same_rows(feeds.news_feed_ingest(spark, data_dir), expected)


def test_entries_and_descriptions_match_brute_force(spark, data_dir):
    entries = [
        (*fetch, entry_index, *entry)
        for *fetch, parsed_entries in brute_force.read_feed_fetches(data_dir)
        for entry_index, entry in enumerate(parsed_entries or [])
    ]
    descriptions = [
        (feed_id, entry_index, company, text)
        for feed_id, company, _, entry_index, _, _, text in entries
        if max(text or " ") > " "
    ]
    assert_same_rows(feeds.feed_entries(spark, data_dir), entries)
    assert_same_rows(feeds.feed_descriptions(spark, data_dir), descriptions)


def test_company_totals_match_brute_force(spark, data_dir):
    lookup_scores = brute_force.make_score_lookup(data_dir)
    story_scores = {
        company: [] for _, company, _, _ in brute_force.read_feed_fetches(data_dir)
    }
    for company, *_, description, _ in brute_force.news(data_dir):
        story_scores[company].append(lookup_scores(description))
    expected = [
        (c, len(s), sum(map(bool, s)), sum(map(sum, s)))
        for c, s in story_scores.items()
    ]
    assert_same_rows(feeds.company_news_sentiment(spark, data_dir), expected)


def test_feed_health_matches_brute_force(spark, data_dir):
    all_fetches = brute_force.read_feed_fetches(data_dir)
    expected = []
    for company in {fetch[1] for fetch in all_fetches}:
        company_fetches = [
            (time, entries) for _, name, time, entries in all_fetches if name == company
        ]
        valid_fetches = [
            (time, entries) for time, entries in company_fetches if entries is not None
        ]
        descriptions = [entry[2] for _, entries in valid_fetches for entry in entries]
        counts = (
            len(company_fetches),
            len(company_fetches) - len(valid_fetches),
            sum(not entries for _, entries in valid_fetches),
        )
        last_valid_at = max((time for time, _ in valid_fetches), default=None)
        expected.append(
            (
                company,
                *counts,
                len(descriptions),
                descriptions.count(None),
                last_valid_at,
            )
        )
    assert_same_rows(feeds.feed_health(spark, data_dir), expected)


def test_streaming_daily_sentiment_matches_brute_force(spark, data_dir):
    assert_same_rows(
        stream_feed_sentiment(spark, data_dir), brute_force.story_days(data_dir)
    )

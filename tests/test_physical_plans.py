"""Test physical plan properties that are critical to performance at scale."""

from __future__ import annotations

import re
from contextlib import redirect_stdout
from io import StringIO

import pytest
from pyspark.sql import DataFrame

from moodwire.plans import (
    company_news,
    company_posts,
    exchange,
    feeds,
    news_scores,
    post_scores,
)
from moodwire.plans.post_emotion import language_emotion
from moodwire.sources.payloads import validate_posts
from moodwire.sources.tables import Tables


@pytest.fixture(autouse=True)
def whole_scan_details(configure):
    configure({"spark.sql.maxMetadataStringLength": 1000})


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


@pytest.mark.parametrize(
    "query", [post_scores.posts_scored_all, news_scores.phrase_sentiment]
)
def test_scoring_has_no_shuffle_join_or_python_udf(spark, awkward_dir, query):
    assert not re.search(
        "Exchange|Join|Python|from_json", get_physical_plan(query(spark, awkward_dir))
    )


def test_scan_uses_predicate_pushdown_and_nested_column_pruning(spark, awkward_dir):
    plan = get_physical_plan(language_emotion(spark, awkward_dir))
    assert "PushedFilters: [IsNull(retweeted_status_id)]" in plan
    assert (
        "struct<text:string,retweeted_status_id:bigint,author:struct<lang:string>>"
        in plan
    )
    assert plan.count("Exchange") == 1


def test_filtering_on_scores_does_not_recompute_them(spark, awkward_dir, lexicon):
    scored_df = lexicon.score(Tables(spark, awkward_dir)["statuses"])
    assert (
        get_physical_plan(scored_df.filter("sentiment > 0 and passion > 3")).count(
            "regexp_extract_all"
        )
        == 1
    )


def test_text_is_tokenized_once_for_mentions_and_scores(spark, awkward_dir):
    plan = get_physical_plan(company_posts.reach_weighted_sentiment(spark, awkward_dir))
    assert plan.count("regexp_extract_all") == 1 and "Join" not in plan


def test_payloads_are_parsed_once(spark, awkward_dir):
    valid_df = validate_posts(Tables(spark, awkward_dir)["status_payloads"]).filter(
        "reason is null"
    )
    assert get_physical_plan(valid_df).count("parseJson") == 1
    assert (
        get_physical_plan(exchange.payload_reject_report(spark, awkward_dir)).count(
            "parseJson"
        )
        == 1
    )
    assert (
        get_physical_plan(feeds.feed_descriptions(spark, awkward_dir)).count(
            "ArrowEvalPython"
        )
        == 1
    )


def test_top_n_applies_partial_limit_before_shuffle(spark, awkward_dir):
    plan = get_physical_plan(company_news.company_top_stories(spark, awkward_dir))
    assert re.search(r"WindowGroupLimit .* 3, Partial", plan)


def test_lexicon_is_broadcast_only_when_small(spark, request, awkward_dir):
    assert "BroadcastHashJoin" in get_physical_plan(
        news_scores.news_word_hits(spark, awkward_dir)
    )
    request.getfixturevalue("as_if_large")
    plan = get_physical_plan(news_scores.news_word_hits(spark, awkward_dir))
    assert "Broadcast" not in plan and "_salt" in plan

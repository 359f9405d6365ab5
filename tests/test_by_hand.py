"""Test boundaries and tie-breaking against hand-computed rows. All posts and news are synthetic."""

from __future__ import annotations

import pytest

from moodwire.models.word_scores import lexicon_propagation
from moodwire.plans import articles, exchange, stores
from moodwire.plans.company_posts import (
    company_sentiment_spikes,
    news_post_lag_correlation,
)
from moodwire.plans.conversations import author_influence
from moodwire.plans.hashtags import trending_hashtags
from moodwire.plans.post_scores import located_posts
from tests.builders import at, entries, message, payload, place, status, write_tables
from tests.compare import assert_same_rows


@pytest.fixture
def tables(spark, tmp_path):
    """Return a table writer that adds a lexicon (``p7`` scores 7) and companies A1 to A4."""
    lexicon = entries(*((f"p{n}", n) for n in range(20)))
    companies = [(f"A{n}",) for n in range(1, 5)]
    return lambda **extra_tables: write_tables(
        tmp_path, lexicon=lexicon, companies=companies, **extra_tables
    )


def test_spike_requires_z_score_above_three_and_full_week_with_nonzero_variance(
    spark, tables
):
    # The baseline week has mean 1 and standard deviation 1.
    week = [0, 2, 0, 2, 0, 2, 1]
    series = {
        "A1": [*week, 5],
        "A2": [*week, 4],
        "A3": [1] * 7 + [9],
        "A4": [*week[:6], 19],
    }
    statuses = [
        status(day, f"{company} p{value}", at(days=day))
        for company, values in series.items()
        for day, value in enumerate(values)
        if value
    ]
    spikes_df = company_sentiment_spikes(spark, tables(statuses=statuses))
    assert_same_rows(spikes_df, [("A1", at(days=7).date(), 5, 1.0, 4.0)])


def test_lag_correlation_pairs_news_with_later_posts_and_requires_three_pairs(
    spark, tables
):
    posts = {"A1": {1: 2, 2: 4, 3: 6, 4: 4}, "A2": {0: 5, 1: 5, 2: 5}}
    statuses = [
        status(d, f"{c} p{n}", at(days=d)) for c in posts for d, n in posts[c].items()
    ]
    news = [
        (f"{c}{d}", c, at(days=d), None, None, f"p{d + 1}")
        for c in posts
        for d in range(3)
    ]
    result_df = news_post_lag_correlation(
        spark, tables(statuses=statuses, news_items=news)
    )
    assert_same_rows(
        result_df, [("A1", 1, 3, 1.0), ("A1", 2, 3, 0.0), ("A2", 0, 3, None)]
    )


def test_influence_uses_edge_weights_and_ignores_self_retweets_and_redeliveries(
    spark, tables
):
    def make_retweet(
        status_id: int, source_author_id: int, **overrides: object
    ) -> dict:
        return status(
            status_id,
            retweeted_status_id=9,
            retweeted_author_id=source_author_id,
            **overrides,
        )

    statuses = [
        make_retweet(1, 2),
        make_retweet(2, 2),
        make_retweet(3, 2),
        make_retweet(4, 3),
        make_retweet(5, 1),
    ]
    statuses += [make_retweet(4, 7, received_at=at(hours=1))]
    # Author 1 gets only the base rank b; the others get b plus a share of 0.85 b, so 3.85 b = 1.
    base_rank = 1 / 3.85
    expected = [
        (1, 0, base_rank),
        (2, 3, base_rank * (1 + 0.85 * 3 / 4)),
        (3, 1, base_rank * (1 + 0.85 / 4)),
    ]
    assert_same_rows(author_influence(spark, tables(statuses=statuses)), expected)


def test_propagation_runs_exactly_five_iterations_over_distinct_words(spark, tables):
    statuses = [status(1, "good good near"), status(2, "alone"), status(3, "loss torn")]
    statuses += [status(4, "good torn"), status(1, "bad near", received_at=at(hours=1))]
    # Each iteration halves the distance to the mean score of the co-occurring lexicon words:
    # 3 for "near" and (3 - 2) / 2 for "torn".
    expected = [("near", 1, 3 * 31 / 32), ("alone", 1, 0.0), ("torn", 2, 0.5 * 31 / 32)]
    assert_same_rows(lexicon_propagation(spark, tables(statuses=statuses)), expected)


def test_trends_compare_with_previous_calendar_day_and_break_ties_by_post_count(
    spark, tables
):
    tags_by_day = {0: "z", 1: "zzzbB", 3: "zabcdefghij"}
    day_tags = [(day, tag) for day, tags in tags_by_day.items() for tag in tags]
    statuses = [
        status(n, "good", at(days=day), tags=[tag])
        for n, (day, tag) in enumerate(day_tags)
    ]
    expected = [
        (0, 1, "z", 1, 0),
        (1, 1, "z", 3, 1),
        (1, 2, "B", 1, 0),
        (1, 3, "b", 1, 0),
    ]
    expected += [(3, rank, tag, 1, 0) for rank, tag in enumerate("abcdefghij", start=1)]
    expected_rows = [(at(days=day).date(), *rest, 2.0, 3.0) for day, *rest in expected]
    assert_same_rows(trending_hashtags(spark, tables(statuses=statuses)), expected_rows)


def test_city_parsing_requires_exactly_two_parts_after_stripping_trailing_commas(
    spark, tables
):
    states = {
        "Austin, TX": "TX",
        "Austin\t,\nTX": "TX",
        "Austin,TX , ,": "TX",
        "Austin, TX ": "TX ",
        "Austin,\xa0TX": "\xa0TX",
        **dict.fromkeys(
            ["Austin", "Austin,", "Austin,,TX", ",Austin,TX", "Austin, TX, USA"], ""
        ),
        **dict.fromkeys([" Austin, TX", "austin, TX", ",", None], ""),
    }
    statuses = [status(n, place=place(full_name)) for n, full_name in enumerate(states)]
    statuses += [
        status(98, place=place(place_type="poi")),
        status(99, place=place(country="")),
    ]
    expected = [
        (n, s, s and "Austin", bool(s))
        for n, s in [*enumerate(states.values()), (98, "")]
    ]
    located_df = located_posts(spark, tables(statuses=statuses))
    assert_same_rows(
        located_df["status_id", "state_code", "city", "has_location"], expected
    )


def test_duplicate_json_keys_use_last_value_in_unconfigured_session(spark, tables):
    def append_members(document: str, members: str) -> str:
        return f"{document[:-1]}, {members}}}"

    lines = [
        append_members(payload(), '"extra": {"a": 1, "a": 2}, "text": "loss"'),
        append_members(payload(id_str="2"), '"id_str": "3"'),
        '{"delete": {"status": {"id_str": "3", "user_id": 1, "user_id": 1}}}',
    ]
    body = '{"docs": [], "docs": [{"headline": "old", "headline": "new"}]}'
    data_dir = tables(
        status_payloads=[(n, at(hours=n), line) for n, line in enumerate(lines)],
        post_messages=[
            (1, at(), None, append_members(message(city=7), '"city": "Waco"'))
        ],
        search_responses=[(1, "apple", at(), body)],
    )
    for query, columns, expected in [
        (
            exchange.post_archive_ingest,
            ["id", "text"],
            [("1", "loss"), ("3", "good gain")],
        ),
        (stores.post_deletions_apply, ["id", "sentiment"], [("1", -2)]),
        (exchange.post_message_import, ["city"], [("Waco",)]),
        (articles.article_ingest, ["headline"], [("new",)]),
    ]:
        assert_same_rows(query(spark.newSession(), data_dir)[columns], expected)

"""Test catalog queries against their DuckDB reference SQL on sample, edge-case and empty tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from moodwire import catalog
from moodwire.models import naive_bayes, naive_bayes_sql, word_scores, word_scores_sql
from moodwire.plans import (
    articles,
    articles_sql,
    company_news,
    company_news_sql,
    company_posts,
    company_posts_sql,
    conversations,
    conversations_sql,
    exchange,
    exchange_sql,
    hashtags,
    hashtags_sql,
    news_scores,
    news_scores_sql,
    post_emotion,
    post_emotion_sql,
    post_scores,
    post_scores_sql,
    stages,
    stages_sql,
    stores,
    stores_sql,
    word_lists,
    word_lists_sql,
)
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
from tests.compare import assert_matches_sql

SQL_BY_QUERY = {
    articles.article_ingest: articles_sql.ARTICLE_INGEST,
    articles.article_search: articles_sql.ARTICLE_SEARCH,
    articles.company_article_sentiment: articles_sql.COMPANY_ARTICLE_SENTIMENT,
    company_news.company_sentiment_trend: company_news_sql.COMPANY_SENTIMENT_TREND,
    company_news.sector_ranking: company_news_sql.SECTOR_RANKING,
    company_news.company_top_stories: company_news_sql.COMPANY_TOP_STORIES,
    company_news.company_driver_words: company_news_sql.COMPANY_DRIVER_WORDS,
    company_posts.company_post_sentiment: company_posts_sql.COMPANY_POST_SENTIMENT,
    company_posts.company_daily_sentiment: company_posts_sql.COMPANY_DAILY_SENTIMENT,
    company_posts.company_sentiment_spikes: company_posts_sql.COMPANY_SENTIMENT_SPIKES,
    company_posts.news_post_lag_correlation: company_posts_sql.NEWS_POST_LAG_CORRELATION,
    company_posts.news_reaction: company_posts_sql.NEWS_REACTION,
    company_posts.reach_weighted_sentiment: company_posts_sql.REACH_WEIGHTED_SENTIMENT,
    conversations.retweet_amplification: conversations_sql.RETWEET_AMPLIFICATION,
    conversations.author_influence: conversations_sql.AUTHOR_INFLUENCE,
    conversations.reply_thread_emotion: conversations_sql.REPLY_THREAD_EMOTION,
    exchange.post_archive_ingest: exchange_sql.POST_ARCHIVE_INGEST,
    exchange.payload_reject_report: exchange_sql.PAYLOAD_REJECT_REPORT,
    exchange.post_message_export: exchange_sql.POST_MESSAGE_EXPORT,
    exchange.post_message_import: exchange_sql.POST_MESSAGE_IMPORT,
    exchange.news_json_exchange: exchange_sql.NEWS_JSON_EXCHANGE,
    hashtags.hashtag_emotion: hashtags_sql.HASHTAG_EMOTION,
    hashtags.polarizing_hashtags: hashtags_sql.POLARIZING_HASHTAGS,
    hashtags.trending_hashtags: hashtags_sql.TRENDING_HASHTAGS,
    hashtags.hashtag_communities: hashtags_sql.HASHTAG_COMMUNITIES,
    news_scores.news_scored_matched: news_scores_sql.NEWS_SCORED_MATCHED,
    news_scores.news_scored_all: news_scores_sql.NEWS_SCORED_ALL,
    news_scores.news_word_hits: news_scores_sql.NEWS_WORD_HITS,
    news_scores.phrase_sentiment: news_scores_sql.PHRASE_SENTIMENT,
    post_emotion.language_emotion: post_emotion_sql.LANGUAGE_EMOTION,
    post_emotion.location_emotion_rollup: post_emotion_sql.LOCATION_EMOTION_ROLLUP,
    post_emotion.author_emotion: post_emotion_sql.AUTHOR_EMOTION,
    post_emotion.sentiment_histogram: post_emotion_sql.SENTIMENT_HISTOGRAM,
    post_emotion.most_passionate_posts: post_emotion_sql.MOST_PASSIONATE_POSTS,
    post_scores.posts_scored_matched: post_scores_sql.POSTS_SCORED_MATCHED,
    post_scores.posts_scored_all: post_scores_sql.POSTS_SCORED_ALL,
    post_scores.post_words: post_scores_sql.POST_WORDS,
    post_scores.located_posts: post_scores_sql.LOCATED_POSTS,
    post_scores.post_filter_funnel: post_scores_sql.POST_FILTER_FUNNEL,
    post_scores.scoring_mode_comparison: post_scores_sql.SCORING_MODE_COMPARISON,
    post_scores.unicode_sentiment: post_scores_sql.UNICODE_SENTIMENT,
    stages.flat_statuses: stages_sql.FLAT_STATUSES,
    stages.fully_located_statuses: stages_sql.FULLY_LOCATED_STATUSES,
    stages.flat_originals: stages_sql.FLAT_ORIGINALS,
    stages.posts_to_score: stages_sql.POSTS_TO_SCORE,
    stages.post_word_occurrences: stages_sql.POST_WORD_OCCURRENCES,
    stages.post_word_hits: stages_sql.POST_WORD_HITS,
    stages.post_id_totals: stages_sql.POST_ID_TOTALS,
    stages.news_total: stages_sql.NEWS_TOTAL,
    stores.daily_emotion_merge: stores_sql.DAILY_EMOTION_MERGE,
    stores.post_store_upsert: stores_sql.POST_STORE_UPSERT,
    stores.post_deletions_apply: stores_sql.POST_DELETIONS_APPLY,
    stores.news_story_upsert: stores_sql.NEWS_STORY_UPSERT,
    word_lists.lexicon_load: word_lists_sql.LEXICON_LOAD,
    word_lists.lexicon_last_wins: word_lists_sql.LEXICON_LAST_WINS,
    word_lists.lexicon_audit: word_lists_sql.LEXICON_AUDIT,
    word_lists.lexicon_coverage: word_lists_sql.LEXICON_COVERAGE,
    word_lists.lexicon_candidates: word_lists_sql.LEXICON_CANDIDATES,
    word_lists.lexicon_accuracy: word_lists_sql.LEXICON_ACCURACY,
    word_lists.lexicon_revision_rescore: word_lists_sql.LEXICON_REVISION_RESCORE,
    companies.stream_company_alerts: companies_sql.STREAM_COMPANY_ALERTS,
    companies.stream_post_latest_news: companies_sql.STREAM_POST_LATEST_NEWS,
    posts.stream_clean_posts: posts_sql.STREAM_CLEAN_POSTS,
    posts.stream_scored_posts: posts_sql.STREAM_SCORED_POSTS,
    posts.stream_distinct_posts: posts_sql.STREAM_DISTINCT_POSTS,
    posts.stream_classified_posts: posts_sql.STREAM_CLASSIFIED_POSTS,
    raw_posts.raw_stream_scoring: totals_sql.RAW_BATCH_LOG,
    reloading.stream_lexicon_reload: reloading_sql.RELOADED_SCORES,
    totals.post_stream_sentiment: totals_sql.POST_STREAM_SENTIMENT,
    totals.stream_running_total: totals_sql.STREAM_RUNNING_TOTAL,
    totals.landed_stream_sentiment: totals_sql.LANDED_STREAM_SENTIMENT,
    totals.stream_message_emotion: totals_sql.STREAM_MESSAGE_EMOTION,
    windows.stream_hourly_emotion: windows_sql.STREAM_HOURLY_EMOTION,
    windows.stream_sliding_hashtags: windows_sql.STREAM_SLIDING_HASHTAGS,
    windows.stream_author_sessions: windows_sql.STREAM_AUTHOR_SESSIONS,
    naive_bayes.naive_bayes_train: naive_bayes_sql.NAIVE_BAYES_TRAIN,
    naive_bayes.naive_bayes_accuracy: naive_bayes_sql.NAIVE_BAYES_ACCURACY,
    word_scores.lexicon_propagation: word_scores_sql.LEXICON_PROPAGATION,
}
QUERIES_WITHOUT_SQL = [
    query for query in catalog.queries().values() if query not in SQL_BY_QUERY
]


@pytest.fixture(scope="module", params=SQL_BY_QUERY)
def comparisons(request, spark, spark_as_if_large, sample_dir, awkward_dir, empty_dir):
    """Compare a query with its SQL in four scenarios, concurrently since small jobs mostly wait."""

    def compare(session, data_dir: str) -> None:
        assert_matches_sql(
            request.param(session, data_dir), SQL_BY_QUERY[request.param], data_dir
        )

    with ThreadPoolExecutor() as pool:
        return {
            "sample": pool.submit(compare, spark, sample_dir),
            "awkward": pool.submit(compare, spark, awkward_dir),
            "empty": pool.submit(compare, spark, empty_dir),
            "as_if_large": pool.submit(compare, spark_as_if_large, awkward_dir),
        }


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty", "as_if_large"])
def test_query_matches_reference_sql(comparisons, tables):
    comparisons[tables].result()


@pytest.mark.parametrize("query", QUERIES_WITHOUT_SQL)
def test_query_without_sql_returns_no_rows_for_empty_tables(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []

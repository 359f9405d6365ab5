"""DuckDB SQL for the output of the company streams after all input is processed."""

from moodwire.sql_fragments import POSTS, floor_timestamp, company_mentions

STREAM_COMPANY_ALERTS = f"""
SELECT company, {floor_timestamp("received_at", 3600)} AS hour_start, count(*) AS n_posts,
    count(*) FILTER (sentiment < 0) AS n_negative, sum(sentiment)::BIGINT AS sentiment
FROM {company_mentions(POSTS)} GROUP BY 1, 2 HAVING n_negative >= 2 AND n_negative > n_posts / 2
"""

STREAM_POST_LATEST_NEWS = f"""
SELECT status_id, posts.company, created_at, sentiment, news_id, fetched_at AS news_fetched_at
FROM {company_mentions(POSTS)} AS posts LEFT JOIN news_items ON news_items.company = posts.company
    AND fetched_at BETWEEN created_at - INTERVAL 6 HOUR AND created_at
QUALIFY row_number() OVER (
    PARTITION BY row_no, posts.company ORDER BY fetched_at DESC, news_id DESC) = 1
"""

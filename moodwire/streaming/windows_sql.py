"""DuckDB reference queries for the windowed streams after all input has been processed."""

from moodwire.plans.hashtags_sql import DELIVERED_POST_HASHTAGS
from moodwire.sql_fragments import POSTS, EMOTION_SUMS, floor_timestamp, scored

STREAM_HOURLY_EMOTION = f"""
WITH posts AS (SELECT *, received_at <= created_at + INTERVAL 1 HOUR AS timely FROM {scored(POSTS)})
SELECT {floor_timestamp("created_at", 3600)} AS hour_start, coalesce(author.lang, '') AS lang,
    count(*) FILTER (timely) AS n_posts, count(*) FILTER (NOT timely) AS n_late,
    coalesce(sum(sentiment) FILTER (timely), 0)::BIGINT AS sentiment,
    coalesce(sum(passion) FILTER (timely), 0)::BIGINT AS passion,
    avg(sentiment) FILTER (timely) AS mean_sentiment
FROM posts GROUP BY 1, 2
"""

STREAM_SLIDING_HASHTAGS = f"""
WITH windowed AS (
    SELECT *, {floor_timestamp("created_at", 900)} - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM {DELIVERED_POST_HASHTAGS})
SELECT window_start, hashtag, {EMOTION_SUMS} FROM windowed GROUP BY window_start, hashtag
"""

STREAM_AUTHOR_SESSIONS = f"""
WITH gaps AS (
    SELECT *, created_at > lag(created_at) OVER (PARTITION BY author_id ORDER BY created_at)
        + INTERVAL 30 MINUTE AS is_new
    FROM {scored(POSTS)}),
sessions AS (
    SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY author_id ORDER BY created_at) AS number
    FROM gaps)
SELECT author_id, min(created_at) AS first_at, max(created_at) AS last_at, {EMOTION_SUMS}
FROM sessions GROUP BY author_id, number
"""

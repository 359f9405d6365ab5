"""DuckDB SQL queries for the hashtag reports."""

from moodwire.sql_fragments import (
    FIRST_POSTS,
    HASHTAGS,
    EMOTION_MEANS,
    POSTS,
    EMOTION_SUMS,
    day,
    scored,
)

DELIVERED_POST_HASHTAGS = (
    f"(SELECT *, unnest({HASHTAGS}) AS hashtag FROM {scored(POSTS)})"
)
UNIQUE_POST_HASHTAGS = (
    f"(SELECT *, unnest({HASHTAGS}) AS hashtag FROM {scored(FIRST_POSTS)})"
)

HASHTAG_EMOTION = f"""
SELECT hashtag, count(DISTINCT author_id) AS n_authors, {EMOTION_SUMS}, {EMOTION_MEANS}
FROM {DELIVERED_POST_HASHTAGS} GROUP BY hashtag
"""

POLARIZING_HASHTAGS = f"""
WITH counts AS (
    SELECT hashtag, count(*) AS n_posts, count(*) FILTER (sentiment > 0) AS n_positive,
        count(*) FILTER (sentiment < 0) AS n_negative,
        2 * least(n_positive, n_negative) / n_posts AS division
    FROM {UNIQUE_POST_HASHTAGS} GROUP BY hashtag HAVING count(*) >= 5)
SELECT (row_number() OVER (ORDER BY division DESC, n_posts DESC, hashtag))::INT AS rank_no, *
FROM counts QUALIFY rank_no <= 50
"""

TRENDING_HASHTAGS = f"""
WITH days AS MATERIALIZED (
    SELECT {day("created_at")} AS created_day, hashtag, count(*) AS n_posts,
        avg(sentiment) AS mean_sentiment
    FROM {UNIQUE_POST_HASHTAGS} GROUP BY ALL),
grown AS (
    SELECT days.*, coalesce(earlier.n_posts, 0) AS n_previous,
        (days.n_posts + 1) / (n_previous + 1) AS growth
    FROM days LEFT JOIN days AS earlier
        ON earlier.hashtag = days.hashtag AND earlier.created_day = days.created_day - 1)
SELECT created_day,
    (row_number() OVER (
        PARTITION BY created_day ORDER BY growth DESC, n_posts DESC, hashtag))::INT AS rank_no,
    hashtag, n_posts, n_previous, growth, mean_sentiment
FROM grown QUALIFY rank_no <= 10
"""

HASHTAG_COMMUNITIES = f"""
WITH RECURSIVE
uses AS MATERIALIZED (
    SELECT status_id, sentiment, hashtag, count(*) OVER (PARTITION BY hashtag) AS n
    FROM {UNIQUE_POST_HASHTAGS}),
links AS (
    SELECT one.hashtag AS a, other.hashtag AS b
    FROM uses AS one JOIN uses AS other USING (status_id)
    GROUP BY a, b HAVING count(*) >= 2 AND 10 * count(*) >= max(one.n + other.n) - count(*)),
reachable AS (
    SELECT hashtag, hashtag AS reached FROM uses
    UNION SELECT hashtag, b FROM reachable JOIN links ON a = reached),
themed AS (SELECT hashtag, min(reached) AS theme, count(*) AS n_hashtags FROM reachable GROUP BY 1),
moods AS (
    SELECT theme, count(*) AS n_posts, sum(sentiment)::BIGINT AS sentiment
    FROM (SELECT DISTINCT theme, status_id, sentiment FROM uses JOIN themed USING (hashtag))
    GROUP BY theme)
SELECT * FROM themed JOIN moods USING (theme)
"""

"""DuckDB SQL queries for the post emotion reports by language, location, author and day."""

from moodwire.sql_fragments import (
    FIRST_POSTS,
    EMOTION_MEANS,
    POSTS,
    EMOTION_SUMS,
    day,
    place_name_part,
    scored,
)

LANGUAGE_EMOTION = f"""
WITH languages AS (
    SELECT coalesce(author.lang, '') AS lang, {EMOTION_SUMS}, {EMOTION_MEANS} FROM {scored(POSTS)} GROUP BY 1)
SELECT *, concat(
    'Emotion(count=', n_posts,
    ', passionScore=', ((20000 * passion + n_posts) // (2 * n_posts)) * 0.0001,
    ', sentimentScore=',
    ((20000 * sentiment + sign(sentiment) * n_posts) // (2 * n_posts)) * 0.0001,
    ')') AS summary
FROM languages
"""

LOCATION_EMOTION_ROLLUP = f"""
WITH located AS (
    SELECT place.country AS land, {place_name_part(2)} AS state, {place_name_part(1)} AS town,
        sentiment, passion
    FROM {scored(POSTS)})
SELECT coalesce(land, '') AS country, coalesce(state, '') AS state_code,
    coalesce(town, '') AS city, {EMOTION_SUMS}, {EMOTION_MEANS}
FROM located WHERE land <> '' AND state <> '' AND town <> ''
GROUP BY ROLLUP (land, state, town) HAVING count(*) > 0
"""

AUTHOR_EMOTION = f"""
SELECT author_id, {EMOTION_SUMS}, {EMOTION_MEANS}, count(DISTINCT {day("created_at")}) AS n_days,
    last(author.followers_count ORDER BY created_at, status_id)
        FILTER (author.followers_count IS NOT NULL) AS follower_count
FROM {scored(FIRST_POSTS)} GROUP BY author_id
"""

SENTIMENT_HISTOGRAM = f"""
WITH placed AS (SELECT coalesce(place.country, '') AS country, sentiment FROM {scored(POSTS)}),
ranked AS (
    SELECT *, count(*) OVER (PARTITION BY country) AS n_all,
        cume_dist() OVER (PARTITION BY country ORDER BY sentiment) AS cumulative_share
    FROM placed)
SELECT country, sentiment, count(*) AS n_posts, count(*) / max(n_all) AS share, cumulative_share
FROM ranked GROUP BY ALL
"""

MOST_PASSIONATE_POSTS = f"""
SELECT {day("created_at")} AS created_day,
    (row_number() OVER (PARTITION BY created_day ORDER BY passion DESC, status_id))::INT AS rank_no,
    status_id, author_id, text, sentiment, passion
FROM {scored(FIRST_POSTS)} WHERE passion > 0 QUALIFY rank_no <= 10
"""

"""DuckDB SQL equivalents of the per-post scores and scoring reports."""

from moodwire.sql_fragments import (
    CLEAN_POSTS,
    CLEAN_POSTS_NOT_EN,
    ALL_LEXICON_ENTRIES,
    IS_CLEAN,
    LAST_WINS_LEXICON,
    POSTS,
    day,
    place_name_part,
    scored,
    words,
)

MATCHED_TOTALS = f"""
SELECT status_id, sum(score)::BIGINT AS sentiment
FROM (SELECT status_id, unnest({words()}) AS word FROM {CLEAN_POSTS_NOT_EN})
JOIN lexicon USING (word) GROUP BY status_id
"""

POSTS_SCORED_MATCHED = f"""
SELECT status_id::VARCHAR AS id, text, author.lang AS lang, sentiment
FROM {CLEAN_POSTS_NOT_EN} JOIN ({MATCHED_TOTALS}) USING (status_id)
"""

POSTS_SCORED_ALL = f"""
SELECT status_id::VARCHAR AS id, received_at, author.lang AS lang, sentiment, passion
FROM {scored(CLEAN_POSTS)}
"""

POST_WORDS = f"SELECT status_id, received_at, {words()} AS words FROM statuses"

LOCATED_POSTS = f"""
SELECT *, state_code <> '' AND city <> '' AS has_location FROM (
    SELECT status_id, received_at, retweeted_status_id IS NOT NULL AS retweet,
        place.country AS country, {place_name_part(2)} AS state_code, {place_name_part(1)} AS city
    FROM statuses WHERE place.country <> '')
"""

POST_FILTER_FUNNEL = f"""
SELECT {day("received_at")} AS arrival_day, count(*) AS n_received,
    count(*) FILTER (place IS NOT NULL) AS n_placed,
    count(*) FILTER (place IS NOT NULL AND retweeted_status_id IS NULL) AS n_original,
    count(*) FILTER ({IS_CLEAN}) AS n_complete,
    count(*) FILTER ({IS_CLEAN} AND author.lang <> 'en') AS n_not_en,
    count(*) FILTER ({IS_CLEAN} AND author.lang <> 'en' AND n_hits > 0) AS n_scored
FROM {scored("statuses", entries=ALL_LEXICON_ENTRIES)} GROUP BY ALL
"""

SCORING_MODE_COMPARISON = f"""
SELECT author.lang AS lang, count(*) AS n_posts, count(totals.sentiment) AS n_matched,
    count(*) FILTER (totals.sentiment <> own.sentiment) AS n_different,
    sum(own.sentiment)::BIGINT AS own_total,
    coalesce(sum(totals.sentiment), 0)::BIGINT AS matched_total
FROM {scored(CLEAN_POSTS)} AS own LEFT JOIN ({MATCHED_TOTALS}) AS totals
    ON totals.status_id = CASE WHEN own.author.lang <> 'en' THEN own.status_id END
GROUP BY ALL
"""

UNICODE_WORDS = words(pattern=r"[\p{L}\p{M}\p{Nd}_]+")

UNICODE_SENTIMENT = f"""
WITH posts AS MATERIALIZED {scored(POSTS)},
whole AS (
    SELECT row_no, sum(score) AS score
    FROM (SELECT row_no, unnest({UNICODE_WORDS}) AS word FROM posts) JOIN {LAST_WINS_LEXICON} USING (word)
    GROUP BY row_no)
SELECT coalesce(author.lang, '') AS lang, count(*) AS n_posts,
    count(*) FILTER (sentiment <> coalesce(score, 0)) AS n_changed,
    sum(sentiment)::BIGINT AS ascii_total, sum(coalesce(score, 0))::BIGINT AS unicode_total
FROM posts LEFT JOIN whole USING (row_no) GROUP BY ALL
"""

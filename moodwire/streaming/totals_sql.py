"""DuckDB reference queries for the streaming totals after all input has been processed."""

from moodwire.plans.exchange_sql import POST_MESSAGE_IMPORT
from moodwire.sql_fragments import (
    CLEAN_POSTS_NOT_EN,
    ALL_LEXICON_ENTRIES,
    IS_CLEAN,
    EMOTION_MEANS,
    EMOTION_SUMS,
    day,
    documents,
    floor_timestamp,
    json_string,
    scored,
)

POST_STREAM_SENTIMENT = f"""
SELECT count(*) AS n_posts, count(*) FILTER (n_hits > 0) AS n_scored,
    coalesce(sum(sentiment), 0)::BIGINT AS total_sentiment
FROM {scored(CLEAN_POSTS_NOT_EN, entries=ALL_LEXICON_ENTRIES)}
"""

STREAM_RUNNING_TOTAL = f"""
WITH arrivals AS (
    SELECT {floor_timestamp("received_at", 10)} AS batch_start,
        CASE WHEN {IS_CLEAN} AND author.lang <> 'en' THEN text END AS text
    FROM statuses)
SELECT batch_start, count(*) AS n_received, count(*) FILTER (n_hits > 0) AS n_scored,
    sum(sentiment)::BIGINT AS batch_sentiment,
    (sum(sum(sentiment)) OVER (ORDER BY batch_start))::BIGINT AS running_total
FROM {scored("arrivals", entries=ALL_LEXICON_ENTRIES)} GROUP BY batch_start
"""

LANDED_STREAM_SENTIMENT = f"""
WITH landed AS (
    SELECT {day("received_at")} AS arrival_day,
        json_type(doc, '$.id') IN ('BIGINT', 'UBIGINT') AS is_status,
        CASE WHEN is_status AND json_type(doc, '$.place') = 'OBJECT'
            AND coalesce(json_type(doc, '$.retweeted_status'), 'NULL') = 'NULL'
            AND {json_string("user.lang")} <> 'en' THEN {json_string("text")} END AS text
    FROM {documents("status_payloads", "payload")})
SELECT arrival_day, count(*) AS n_lines, count(*) FILTER (is_status) AS n_statuses,
    count(text) AS n_posts, sum(sentiment)::BIGINT AS total_sentiment
FROM {scored("landed", entries=ALL_LEXICON_ENTRIES)} GROUP BY arrival_day
"""

STREAM_MESSAGE_EMOTION = f"""
SELECT country_code, state_code, {EMOTION_SUMS}, {EMOTION_MEANS}
FROM {scored(f"({POST_MESSAGE_IMPORT})")} WHERE NOT retweet GROUP BY country_code, state_code
"""

RAW_BATCH_LOG = f"""
WITH landed AS (
    SELECT {floor_timestamp("received_at", 10)} AS batch_start,
        json_type(doc, '$.id') IN ('BIGINT', 'UBIGINT') AND json_type(doc, '$.place') = 'OBJECT'
            AND coalesce(json_type(doc, '$.retweeted_status'), 'NULL') = 'NULL'
            AND json_type(doc, '$.text') = 'VARCHAR'
            AND json_type(doc, '$.user.lang') = 'VARCHAR' AS is_post,
        CASE WHEN is_post AND {json_string("user.lang")} <> 'en'
            THEN {json_string("text")} END AS text
    FROM {documents("status_payloads", "payload")})
SELECT batch_start, count(*) AS n_lines, count(*) FILTER (is_post) AS n_posts,
    count(*) FILTER (n_hits > 0) AS n_scored, sum(sentiment)::BIGINT AS batch_sentiment,
    (sum(sum(sentiment)) OVER (ORDER BY batch_start))::BIGINT AS running_total
FROM {scored("landed", entries=ALL_LEXICON_ENTRIES)} GROUP BY batch_start
"""

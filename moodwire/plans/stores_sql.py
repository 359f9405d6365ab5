"""DuckDB SQL equivalents of the incremental tables after all input has been loaded."""

from moodwire.sql_fragments import (
    LAST_DELIVERIES,
    EMOTION_MEANS,
    POSTS,
    EMOTION_SUMS,
    day,
    documents,
    json_string,
    scored,
)

DAILY_EMOTION_MERGE = f"""
SELECT {day("created_at")} AS created_day, coalesce(place.country, '') AS country, {EMOTION_SUMS}, {EMOTION_MEANS}
FROM {scored(POSTS)} GROUP BY 1, 2
"""

POST_STORE_UPSERT = f"""
WITH deliveries AS (
    SELECT status_id, min(received_at) AS first_received_at, max(received_at) AS last_received_at,
        count(DISTINCT received_at) AS n_deliveries
    FROM statuses GROUP BY status_id)
SELECT status_id, author_id, text, retweet_count, sentiment, deliveries.* EXCLUDE (status_id)
FROM {scored(LAST_DELIVERIES)} JOIN deliveries USING (status_id)
"""

POST_DELETIONS_APPLY = f"""
WITH landed AS MATERIALIZED (
    SELECT line_id, {json_string("id_str")} AS id, {json_string("text")} AS text,
        {json_string("delete.status.id_str")} AS deleted_id
    FROM {documents("status_payloads", "payload")}),
newest AS (
    SELECT DISTINCT ON (id) id, line_id, text FROM landed
    WHERE id IS NOT NULL AND text IS NOT NULL ORDER BY line_id DESC)
SELECT id, line_id, text, sentiment FROM {scored("newest")}
WHERE id NOT IN (SELECT deleted_id FROM landed WHERE deleted_id IS NOT NULL)
"""

NEWS_STORY_UPSERT = f"""
SELECT DISTINCT ON (company, link) company, link, min(fetched_at) OVER story AS first_seen_at,
    max(fetched_at) OVER story AS last_seen_at, count(*) OVER story AS n_fetches,
    title, description, sentiment
FROM {scored("news_items", "description")} WHERE link <> ''
WINDOW story AS (PARTITION BY company, link) ORDER BY fetched_at DESC, news_id DESC
"""

"""DuckDB SQL for the output of the per-post streams after all input is processed."""

from moodwire.models.naive_bayes_sql import SINGLE_MODEL_CTES, prediction_ctes
from moodwire.sql_fragments import (
    CLEAN_POSTS,
    CLEAN_POSTS_NOT_EN,
    ALL_LEXICON_ENTRIES,
    POSTS,
    flatten_posts,
    floor_timestamp,
    scored,
)

STREAM_CLEAN_POSTS = f"SELECT * FROM {flatten_posts(CLEAN_POSTS)}"

STREAM_SCORED_POSTS = f"""
SELECT {floor_timestamp("received_at", 10)} AS batch_start, status_id::VARCHAR AS id, text,
    author.lang AS lang, (sum(sentiment) OVER copies)::BIGINT AS sentiment
FROM {scored(CLEAN_POSTS_NOT_EN, entries=ALL_LEXICON_ENTRIES)}
WINDOW copies AS (PARTITION BY batch_start, status_id) QUALIFY sum(n_hits) OVER copies > 0
"""

STREAM_DISTINCT_POSTS = f"""
SELECT DISTINCT ON (status_id) status_id, received_at, sentiment, passion
FROM {scored(CLEAN_POSTS)} ORDER BY received_at
"""

STREAM_CLASSIFIED_POSTS = f"""
WITH {SINGLE_MODEL_CTES}, {prediction_ctes(f"(SELECT status_id, text, 0 AS model FROM {POSTS})")}
SELECT status_id, predicted, probability FROM verdicts
"""

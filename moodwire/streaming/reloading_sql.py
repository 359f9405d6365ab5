"""DuckDB SQL for the output of the lexicon-reloading stream after all input is processed."""

from moodwire.plans.word_lists_sql import LEXICON_LOAD
from moodwire.sql_fragments import CLEAN_POSTS, floor_timestamp, words

RELOADED_SCORES = f"""
WITH entries AS (
    SELECT file_name, word, arg_max(score, line_no)::BIGINT AS score
    FROM (({LEXICON_LOAD}) UNION ALL BY NAME SELECT * FROM lexicon) GROUP BY file_name, word),
changes AS (
    SELECT uploaded_at, arg_max(file_name, upload_id) AS word_list FROM lexicon_uploads
    WHERE file_name IN (SELECT file_name FROM entries) GROUP BY uploaded_at),
posts AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_no
    FROM {CLEAN_POSTS} ASOF LEFT JOIN changes ON {floor_timestamp("received_at", 10)} >= uploaded_at),
hits AS (
    SELECT row_no, score FROM (SELECT row_no, word_list, unnest({words()}) AS token FROM posts)
    JOIN entries ON word = token AND file_name IS NOT DISTINCT FROM word_list)
SELECT status_id, received_at, word_list, coalesce(sum(score), 0)::BIGINT AS sentiment,
    coalesce(sum(abs(score)), 0)::BIGINT AS passion
FROM posts LEFT JOIN hits USING (row_no) GROUP BY row_no, status_id, received_at, word_list
"""

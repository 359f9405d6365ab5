"""DuckDB SQL implementation of lexicon score propagation."""

from moodwire.sql_fragments import FIRST_POSTS, LAST_WINS_LEXICON, words

LEXICON_PROPAGATION = f"""
WITH RECURSIVE
cells AS MATERIALIZED (
    SELECT status_id, word, score AS listed
    FROM (SELECT status_id, unnest(list_distinct({words()})) AS word FROM {FIRST_POSTS})
    LEFT JOIN {LAST_WINS_LEXICON} USING (word)),
steps AS (
    SELECT word, count(*) AS n_posts, 0::DOUBLE AS score, 0 AS step
    FROM cells WHERE listed IS NULL GROUP BY word
    UNION ALL
    SELECT word, count(*), avg(post_value), step + 1 FROM (
        SELECT word, step, avg(coalesce(listed, score)) OVER (PARTITION BY status_id) AS post_value
        FROM cells LEFT JOIN steps USING (word))
    WHERE step < 5 GROUP BY word, step)
SELECT word, n_posts, score FROM steps WHERE step = 5
"""

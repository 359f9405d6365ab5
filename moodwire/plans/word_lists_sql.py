"""DuckDB SQL equivalents of the lexicon tables and reports."""

from moodwire.sql_fragments import (
    LABELED_EXAMPLES,
    FIRST_POSTS,
    POLARITY,
    POSTS,
    scored,
    words,
)

UPLOADED_LINES = r"""
WITH cut AS (
    SELECT file_name, regexp_extract_all(file_text, '[^\r\n]*(\r\n|\r|\n)|[^\r\n]+') AS texts
    FROM lexicon_files),
split AS (
    SELECT file_name, generate_subscripts(texts, 1) AS line_no,
        string_split(rtrim(unnest(texts), chr(13) || chr(10)), chr(9)) AS fields
    FROM cut)
SELECT file_name, line_no, fields[1] AS word,
    CASE WHEN regexp_full_match(fields[2], '[+-]?[0-9]+')
        THEN try_cast(fields[2] AS INT) END AS score
FROM split
"""

ACCEPTED_FILES = f"""
SELECT file_name FROM lexicon_files
EXCEPT SELECT file_name FROM ({UPLOADED_LINES}) WHERE score IS NULL
"""

LEXICON_LOAD = f"SELECT * FROM ({UPLOADED_LINES}) WHERE file_name IN ({ACCEPTED_FILES})"

LEXICON_LAST_WINS = """
SELECT word, arg_max(score, line_no) AS score, max(line_no) AS line_no, count(*) AS n_entries
FROM lexicon GROUP BY word
"""

LEXICON_AUDIT = f"""
WITH in_posts AS (SELECT unnest({words()}) AS word FROM statuses),
in_news AS (SELECT unnest({words("description")}) AS word FROM news_items)
SELECT line_no, word, score, regexp_full_match(word, '[a-z0-9_]+') AS matchable,
    line_no < max(line_no) OVER (PARTITION BY word) AS superseded,
    score BETWEEN -5 AND 5 AS in_range,
    (SELECT count(*) FROM in_posts WHERE in_posts.word = lexicon.word) AS n_post_uses,
    (SELECT count(*) FROM in_news WHERE in_news.word = lexicon.word) AS n_news_uses
FROM lexicon
"""

LEXICON_COVERAGE = f"""
WITH posts AS (
    SELECT coalesce(author.lang, '') AS lang, {words()} AS words, n_hits FROM {scored(POSTS)}),
unlisted AS (
    SELECT lang, count(DISTINCT word) AS n
    FROM (SELECT lang, unnest(words) AS word FROM posts) ANTI JOIN lexicon USING (word)
    GROUP BY lang)
SELECT lang, count(*) AS n_posts, count(*) FILTER (n_hits > 0) AS n_covered,
    sum(len(words))::BIGINT AS n_words, sum(n_hits)::BIGINT AS n_known,
    coalesce(max(n), 0) AS n_distinct_unknown, sum(n_hits) / nullif(sum(len(words)), 0) AS coverage
FROM posts LEFT JOIN unlisted USING (lang) GROUP BY lang
"""

LEXICON_CANDIDATES = f"""
WITH posts AS MATERIALIZED {scored(FIRST_POSTS)},
counts AS (
    SELECT word, count(*) AS n_posts, count(*) FILTER (sentiment > 0) AS n_positive,
        count(*) FILTER (sentiment < 0) AS n_negative
    FROM (SELECT sentiment, unnest(list_distinct({words()})) AS word FROM posts)
    ANTI JOIN lexicon USING (word) GROUP BY word)
SELECT *, ((n_positive + 1) / (SELECT count(*) + 2 FROM posts WHERE sentiment > 0))
    / ((n_negative + 1) / (SELECT count(*) + 2 FROM posts WHERE sentiment < 0)) AS lean
FROM counts WHERE n_posts >= 5
"""

LEXICON_ACCURACY = f"""
WITH cells AS (
    SELECT polarity, unnest(['negative', 'neutral', 'positive']) AS predicted
    FROM (SELECT unnest(['negative', 'neutral', 'positive']) AS polarity)),
judged AS (SELECT post_id, polarity, {POLARITY} AS predicted FROM {scored(LABELED_EXAMPLES)})
SELECT polarity, predicted, count(post_id) AS n_posts,
    count(post_id) / nullif(sum(count(post_id)) OVER (PARTITION BY polarity), 0) AS share
FROM cells LEFT JOIN judged USING (polarity, predicted) GROUP BY polarity, predicted
"""

LEXICON_REVISION_RESCORE = f"""
WITH revised AS (
    SELECT file_name, word, arg_max(score, line_no) AS score FROM ({LEXICON_LOAD}) GROUP BY ALL),
rescored AS (
    SELECT file_name, news_id, sum(score) AS score
    FROM (SELECT news_id, unnest({words("description")}) AS word FROM news_items)
    JOIN revised USING (word) GROUP BY ALL),
per_file AS (
    SELECT *, unnest((SELECT list(file_name) FROM ({ACCEPTED_FILES}))) AS file_name
    FROM {scored("news_items", "description")})
SELECT file_name, company, count(*) AS n_news,
    count(*) FILTER (sentiment <> coalesce(score, 0)) AS n_changed,
    count(*) FILTER (sentiment * score < 0) AS n_flipped,
    sum(sentiment)::BIGINT AS old_total, coalesce(sum(score), 0)::BIGINT AS new_total
FROM per_file LEFT JOIN rescored USING (file_name, news_id) GROUP BY ALL
"""

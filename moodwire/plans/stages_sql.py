"""DuckDB SQL equivalents of the intermediate tables of matched scoring."""

from moodwire.sql_fragments import (
    CLEAN_POSTS_NOT_EN,
    ALL_LEXICON_ENTRIES,
    flatten_posts,
    scored,
    words,
)

FLAT_STATUSES = (
    f"SELECT * FROM {flatten_posts('(SELECT * FROM statuses WHERE place IS NOT NULL)')}"
)

FULLY_LOCATED_STATUSES = (
    f"{FLAT_STATUSES} WHERE '' NOT IN (country_code, state_code, city)"
)

FLAT_ORIGINALS = f"{FLAT_STATUSES} WHERE NOT retweet"

POSTS_TO_SCORE = f"SELECT * FROM {flatten_posts(CLEAN_POSTS_NOT_EN)}"

POST_WORD_OCCURRENCES = f"""
SELECT id, (generate_subscripts(words, 1) - 1)::INT AS word_no, unnest(words) AS word
FROM (SELECT id, {words()} AS words FROM ({POSTS_TO_SCORE}))
"""

POST_WORD_HITS = f"""
SELECT id, word_no, word, line_no, score FROM ({POST_WORD_OCCURRENCES}) JOIN lexicon USING (word)
"""

POST_ID_TOTALS = (
    f"SELECT id, sum(score)::BIGINT AS sentiment FROM ({POST_WORD_HITS}) GROUP BY id"
)

NEWS_TOTAL = f"""
SELECT count(*) AS n_news, count(*) FILTER (n_hits > 0) AS n_scored,
    coalesce(sum(sentiment), 0)::BIGINT AS total_sentiment
FROM {scored("news_items", "description", ALL_LEXICON_ENTRIES)}
"""

"""DuckDB SQL queries for per-record news scores."""

from moodwire.sql_fragments import ALL_LEXICON_ENTRIES, scored, words

NEWS_SCORED_MATCHED = f"""
SELECT news_id, company, title, link, description, sentiment
FROM {scored("news_items", "description", ALL_LEXICON_ENTRIES)} WHERE n_hits > 0
"""

NEWS_SCORED_ALL = f"""
SELECT news_id, company, title, sentiment, passion FROM {scored("news_items", "description")}
"""

NEWS_WORD_HITS = f"""
WITH cut AS (SELECT news_id, {words("description")} AS words FROM news_items),
tokens AS (SELECT news_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM cut)
SELECT news_id, (place - 1)::INT AS word_no, word, line_no, score
FROM tokens JOIN lexicon USING (word)
"""

PHRASE_SENTIMENT = f"""
WITH RECURSIVE
phrases AS (
    SELECT {words("word")} AS phrase, arg_max(score, line_no) AS score FROM lexicon GROUP BY 1),
cut AS (SELECT news_id, {words("description")} AS words FROM news_items),
places AS (SELECT news_id, words, generate_subscripts(words, 1) AS place FROM cut),
longest AS MATERIALIZED (
    SELECT news_id, place, max(len(phrase)) AS size, arg_max(score, len(phrase)) AS score
    FROM places JOIN phrases ON words[place] = phrase[1]
    WHERE list_slice(words, place, place + len(phrase) - 1) = phrase GROUP BY ALL),
taken AS (
    SELECT * FROM longest QUALIFY place = min(place) OVER (PARTITION BY news_id)
    UNION ALL
    SELECT later.* FROM taken JOIN longest AS later
        ON later.news_id = taken.news_id AND later.place >= taken.place + taken.size
    QUALIFY later.place = min(later.place) OVER (PARTITION BY later.news_id))
SELECT news_id, coalesce(sum(score), 0)::BIGINT AS sentiment, count(score) AS n_matches,
    count(*) FILTER (size > 1) AS n_phrases
FROM news_items LEFT JOIN taken USING (news_id) GROUP BY news_id
"""

"""DuckDB SQL reference queries for the company news reports."""

from moodwire.sql_fragments import POLARITY, day, scored, words

SCORED_NEWS = scored("news_items", "description")

COMPANY_SENTIMENT_TREND = f"""
WITH news AS (SELECT company, {day("fetched_at")} AS news_day, sentiment FROM {SCORED_NEWS}),
calendar AS (
    SELECT company,
        unnest(generate_series(min(news_day), max(news_day), INTERVAL 1 DAY))::DATE AS news_day
    FROM news GROUP BY company),
series AS (
    SELECT company, news_day, count(sentiment) AS n_news,
        coalesce(sum(sentiment), 0)::BIGINT AS sentiment
    FROM calendar LEFT JOIN news USING (company, news_day) GROUP BY company, news_day)
SELECT *, sum(sentiment) OVER seven / nullif(sum(n_news) OVER seven, 0) AS mean_7d,
    (sum(sentiment) OVER (PARTITION BY company ORDER BY news_day))::BIGINT AS running_sentiment
FROM series WINDOW seven AS (PARTITION BY company ORDER BY news_day ROWS 6 PRECEDING)
"""

SECTOR_RANKING = f"""
WITH news AS (
    SELECT company, coalesce(sector, '') AS sector, sentiment
    FROM {SCORED_NEWS} JOIN companies USING (company)),
sectors AS (SELECT sector, avg(sentiment) AS sector_mean FROM news GROUP BY sector)
SELECT company, sector, count(*) AS n_news, avg(sentiment) AS mean_sentiment, sector_mean,
    (rank() OVER (PARTITION BY sector ORDER BY sum(sentiment) / count(*) DESC))::INT AS sector_rank
FROM news JOIN sectors USING (sector) GROUP BY company, sector, sector_mean
"""

COMPANY_TOP_STORIES = f"""
WITH stories AS (
    SELECT DISTINCT ON (company, description) *, {POLARITY} AS direction
    FROM {SCORED_NEWS} WHERE sentiment <> 0 ORDER BY fetched_at, news_id)
SELECT company, direction,
    (row_number() OVER (
        PARTITION BY company, direction ORDER BY abs(sentiment) DESC, news_id))::INT AS rank_no,
    news_id, title, sentiment
FROM stories QUALIFY rank_no <= 3
"""

COMPANY_DRIVER_WORDS = f"""
WITH tokens AS (SELECT company, news_id, unnest({words("description")}) AS word FROM news_items),
weights AS (SELECT word, sum(score) AS score FROM lexicon GROUP BY word),
used AS (
    SELECT company, word, count(*) AS n_uses, count(DISTINCT news_id) AS n_news,
        sum(score)::BIGINT AS contribution
    FROM tokens JOIN weights USING (word) GROUP BY ALL)
SELECT company,
    (row_number() OVER (
        PARTITION BY company ORDER BY abs(contribution) DESC, word))::INT AS rank_no,
    word, n_uses, n_news, contribution
FROM used WHERE contribution <> 0 QUALIFY rank_no <= 10
"""

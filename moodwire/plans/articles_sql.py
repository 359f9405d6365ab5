"""DuckDB SQL reference queries for the article jobs and reports."""

from moodwire.sql_fragments import documents, json_string, scored

ARTICLE_INGEST = f"""
WITH listed AS (
    SELECT response_id, CASE
        WHEN json_type(doc, '$.docs') = 'ARRAY' THEN json_extract(doc, '$.docs[*]')
        ELSE json_extract(doc, '$.response.docs[*]') END AS docs
    FROM {documents("search_responses", "body")}),
elements AS (
    SELECT response_id, generate_subscripts(docs, 1) - 1 AS doc_no, unnest(docs) AS doc FROM listed)
SELECT response_id, doc_no::INT AS doc_no,
    {json_string("lead_paragraph")} AS lead_paragraph,
    {json_string("abstract")} AS abstract,
    coalesce({json_string("headline")}, {json_string("headline.main")}) AS headline,
    {json_string("news_desk")} AS news_desk,
    coalesce({json_string("byline")}, {json_string("byline.original")}) AS byline,
    try_strptime(left({json_string("pub_date")}, 10), '%Y-%m-%d')::DATE AS pub_day
FROM elements WHERE json_type(doc) = 'OBJECT'
"""

ARTICLE_SEARCH = f"""
SELECT * EXCLUDE (pub_day) FROM ({ARTICLE_INGEST})
WHERE pub_day BETWEEN DATE '2015-06-10' AND DATE '2015-06-11'
    AND contains(lower(concat_ws(' ', headline, abstract, lead_paragraph)), 'apple')
"""

COMPANY_ARTICLE_SENTIMENT = f"""
WITH articles AS (
    SELECT DISTINCT coalesce(headline, '') AS headline, coalesce(abstract, '') AS abstract,
        coalesce(lead_paragraph, '') AS lead_paragraph, coalesce(news_desk, '') AS news_desk
    FROM ({ARTICLE_INGEST}))
SELECT company, news_desk, count(*) AS n_articles, sum(sentiment)::BIGINT AS total_sentiment
FROM {scored("articles", "lead_paragraph")} JOIN companies
    ON keyword <> '' AND (contains(lower(headline), lower(keyword))
        OR contains(lower(abstract), lower(keyword))
        OR contains(lower(lead_paragraph), lower(keyword)))
GROUP BY ALL
"""

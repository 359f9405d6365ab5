"""DuckDB SQL queries for the reports on posts that mention companies."""

from moodwire.sql_fragments import (
    FIRST_POSTS,
    LAST_POSTS,
    EMOTION_MEANS,
    POSTS,
    day,
    company_mentions,
    scored,
)

COMPANY_POST_SENTIMENT = f"""
SELECT company, count(status_id) AS n_posts, coalesce(sum(sentiment), 0)::BIGINT AS sentiment,
    coalesce(sum(passion), 0)::BIGINT AS passion, {EMOTION_MEANS}
FROM companies LEFT JOIN {company_mentions(POSTS)} USING (company) GROUP BY company
"""

DAILY_NEWS_TOTALS = f"""
SELECT company, {day("fetched_at")} AS report_day, count(*) AS n, sum(sentiment)::BIGINT AS summed
FROM {scored("news_items", "description")} SEMI JOIN companies USING (company) GROUP BY ALL
"""

DAILY_POST_TOTALS = f"""
SELECT company, {day("created_at")} AS report_day, count(*) AS n, sum(sentiment)::BIGINT AS summed
FROM {company_mentions(POSTS)} GROUP BY ALL
"""

COMPANY_DAILY_SENTIMENT = f"""
SELECT company, report_day,
    coalesce(news.n, 0) AS n_news, coalesce(news.summed, 0) AS news_sentiment,
    coalesce(posts.n, 0) AS n_posts, coalesce(posts.summed, 0) AS post_sentiment
FROM ({DAILY_NEWS_TOTALS}) AS news FULL JOIN ({DAILY_POST_TOTALS}) AS posts USING (company, report_day)
"""

COMPANY_SENTIMENT_SPIKES = f"""
WITH days AS MATERIALIZED ({DAILY_POST_TOTALS}),
looking_back AS (
    SELECT *, report_day - unnest([1, 2, 3, 4, 5, 6, 7]) AS earlier_day FROM days
    WHERE report_day - 7 >= (SELECT min({day("created_at")}) FROM statuses)),
baselines AS (
    SELECT today.company, today.report_day AS created_day, today.summed AS sentiment,
        avg(coalesce(earlier.summed, 0)) AS baseline_mean,
        stddev_samp(coalesce(earlier.summed, 0)) AS deviation
    FROM looking_back AS today LEFT JOIN days AS earlier
        ON earlier.company = today.company AND earlier.report_day = today.earlier_day
    GROUP BY ALL)
SELECT * EXCLUDE (deviation), (sentiment - baseline_mean) / deviation AS z_score
FROM baselines WHERE deviation > 0 AND abs(z_score) > 3 + 1e-12
"""

NEWS_POST_LAG_CORRELATION = f"""
SELECT news.company, (posts.report_day - news.report_day)::INT AS lag_days, count(*) AS n_days,
    CASE WHEN count(DISTINCT news.summed) > 1 AND count(DISTINCT posts.summed) > 1
        THEN round(corr(news.summed, posts.summed), 6) END AS correlation
FROM ({DAILY_NEWS_TOTALS}) AS news JOIN ({DAILY_POST_TOTALS}) AS posts
    ON news.company = posts.company AND abs(posts.report_day - news.report_day) <= 2
GROUP BY ALL HAVING count(*) >= 3
"""

NEWS_REACTION = f"""
SELECT news_id, news.company, fetched_at,
    count(*) FILTER (created_at < fetched_at) AS n_before,
    coalesce(sum(sentiment) FILTER (created_at < fetched_at), 0)::BIGINT AS sentiment_before,
    count(*) FILTER (created_at >= fetched_at) AS n_after,
    coalesce(sum(sentiment) FILTER (created_at >= fetched_at), 0)::BIGINT AS sentiment_after
FROM (SELECT * FROM news_items SEMI JOIN companies USING (company)) AS news
LEFT JOIN {company_mentions(FIRST_POSTS)} AS posts ON posts.company = news.company
    AND created_at >= fetched_at - INTERVAL 6 HOUR AND created_at < fetched_at + INTERVAL 6 HOUR
GROUP BY ALL
"""

REACH_WEIGHTED_SENTIMENT = f"""
WITH weighed AS (
    SELECT company, {day("created_at")} AS created_day, sentiment,
        greatest(author.followers_count, 0) AS followers, greatest(retweet_count, 0) + 1 AS shares
    FROM {company_mentions(LAST_POSTS)})
SELECT company, created_day, count(*) AS n_posts, sum(followers)::BIGINT AS reach,
    avg(sentiment) AS mean_sentiment,
    sum(sentiment * followers) / nullif(sum(followers), 0) AS follower_weighted,
    sum(sentiment * shares) / sum(shares) AS retweet_weighted
FROM weighed GROUP BY ALL
"""

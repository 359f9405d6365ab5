"""DuckDB SQL queries for the retweet and reply reports."""

from moodwire.sql_fragments import FIRST_DELIVERIES, FIRST_POSTS, POLARITY, scored

RETWEET_AMPLIFICATION = f"""
SELECT {POLARITY} AS polarity, count(DISTINCT posts.status_id) AS n_posts,
    count(DISTINCT retweets.retweeted_status_id) AS n_retweeted,
    count(retweets.status_id) AS n_retweets,
    coalesce(sum(retweets.author.followers_count), 0)::BIGINT AS added_reach,
    n_retweets / n_posts AS retweets_per_post
FROM {scored(FIRST_POSTS)} AS posts
LEFT JOIN {FIRST_DELIVERIES} AS retweets ON retweets.retweeted_status_id = posts.status_id
GROUP BY 1
"""

AUTHOR_INFLUENCE = f"""
WITH RECURSIVE
retweets AS MATERIALIZED (
    SELECT author_id AS src, retweeted_author_id AS dst,
        1 / count(*) OVER (PARTITION BY author_id) AS share
    FROM {FIRST_DELIVERIES}
    WHERE retweeted_status_id IS NOT NULL AND retweeted_author_id <> author_id),
authors AS MATERIALIZED (
    SELECT author_id, count(*) OVER () AS n, author_id NOT IN (SELECT src FROM retweets) AS is_sink,
        (SELECT count(*) FROM retweets WHERE dst = author_id) AS n_retweets
    FROM (SELECT src AS author_id FROM retweets UNION SELECT dst FROM retweets)),
steps AS (
    SELECT *, 0 AS step, 1 / n AS influence FROM authors
    UNION ALL
    SELECT author_id, n, is_sink, n_retweets, step + 1,
        0.15 / n + 0.85 * (coalesce(received, 0) + sum(is_sink::INT * influence) OVER () / n)
    FROM steps LEFT JOIN (
        SELECT dst, sum(share * influence) AS received
        FROM retweets JOIN steps ON src = author_id GROUP BY dst) ON dst = author_id
    WHERE step < 20)
SELECT author_id, n_retweets, influence FROM steps WHERE step = 20
"""

REPLY_THREAD_EMOTION = f"""
WITH RECURSIVE
posts AS MATERIALIZED {scored(FIRST_POSTS)},
replies AS MATERIALIZED (
    SELECT status_id, reply_to_status_id AS parent FROM posts
    WHERE reply_to_status_id < status_id AND reply_to_status_id IN (SELECT status_id FROM posts)),
threads AS (
    SELECT status_id, status_id AS root_id, 0 AS depth
    FROM posts ANTI JOIN replies USING (status_id)
    UNION ALL
    SELECT replies.status_id, root_id, depth + 1
    FROM threads JOIN replies ON parent = threads.status_id)
SELECT root_id, count(*) AS n_posts, count(DISTINCT author_id) AS n_authors,
    max(depth) AS max_depth,
    max(sentiment) FILTER (depth = 0) AS root_sentiment,
    sum(sentiment)::BIGINT AS sentiment, sum(passion)::BIGINT AS passion
FROM threads JOIN posts USING (status_id) GROUP BY root_id HAVING count(*) >= 2
"""

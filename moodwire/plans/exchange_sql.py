"""DuckDB SQL queries for the results of the JSON import and export jobs."""

from moodwire.sql_fragments import (
    CLEAN_POSTS,
    documents,
    flatten_posts,
    json_boolean,
    json_integer,
    json_string,
    place_name_part,
)

LINE_OUTCOMES = f"""
SELECT *, CASE
    WHEN coalesce(payload, '') = '' THEN 'empty'
    WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
    WHEN 'OBJECT' IN (json_type(doc, '$.delete'), json_type(doc, '$.limit')) THEN 'notice'
    WHEN {json_string("id_str")} IS NULL THEN 'id_str'
    WHEN {json_string("text")} IS NULL THEN 'text'
    WHEN {json_boolean("retweeted")} IS NULL THEN 'retweeted'
    WHEN {json_integer("retweet_count")} IS NULL THEN 'retweet_count'
    WHEN {json_string("place.country_code")} IS NULL THEN 'place.country_code'
    WHEN {json_string("place.place_type")} IS NULL THEN 'place.place_type'
    WHEN {json_string("place.full_name")} IS NULL THEN 'place.full_name'
    WHEN {json_integer("user.followers_count")} IS NULL THEN 'user.followers_count'
    WHEN {json_string("user.lang")} IS NULL THEN 'user.lang'
    WHEN {json_string("place.name")} IS NULL THEN 'place.name'
    ELSE 'ok' END AS outcome
FROM {documents("status_payloads", "payload")}
"""

PAYLOAD_REJECT_REPORT = f"""
SELECT outcome, count(*) AS n_lines, min(line_id) AS first_line_id
FROM ({LINE_OUTCOMES}) GROUP BY outcome
"""

POST_ARCHIVE_INGEST = f"""
WITH valid AS (
    SELECT line_id, doc, doc ->> '$.place.place_type' AS kind, doc ->> '$.place.name' AS name,
        doc ->> '$.place.full_name' AS full_name,
        [{json_string("text", "t")} FOR t IN json_extract(doc, '$.entities.hashtags[*]')] AS tags
    FROM ({LINE_OUTCOMES}) WHERE outcome = 'ok')
SELECT line_id, doc ->> '$.id_str' AS id, doc ->> '$.text' AS text,
    {json_integer("retweet_count")} AS retweet_count,
    {json_integer("user.followers_count")} AS follower_count, doc ->> '$.user.lang' AS lang,
    list_sort(list_distinct([tag FOR tag IN tags IF tag <> ''])) AS hashtags,
    {json_boolean("retweeted")} AS retweet, doc ->> '$.place.country_code' AS country_code,
    {place_name_part(2, "kind", "name", "full_name")} AS state_code,
    {place_name_part(1, "kind", "name", "full_name")} AS city
FROM valid
"""

POST_MESSAGE_EXPORT = f"""
SELECT id AS msg_key, json_object(
    'id', id, 'text', text, 'retweet_count', retweet_count, 'followerCount', follower_count,
    'lang', lang, 'hashtags', hashtags, 'retweet', retweet, 'countryCode', country_code,
    'stateCode', state_code, 'city', city)::VARCHAR AS msg_value
FROM {flatten_posts(CLEAN_POSTS)}
"""

POST_MESSAGE_IMPORT = f"""
SELECT * FROM (
    SELECT message_id, {json_string("id")} AS id, {json_string("text")} AS text,
        {json_integer("retweet_count")} AS retweet_count,
        {json_integer("followerCount")} AS follower_count, {json_string("lang")} AS lang,
        CASE WHEN json_type(doc, '$.hashtags') = 'ARRAY'
            AND list_has_all(['VARCHAR'], json_type(doc, '$.hashtags[*]'))
            THEN list_sort(list_distinct(doc ->> '$.hashtags[*]')) END AS hashtags,
        {json_boolean("retweet")} AS retweet, {json_string("countryCode")} AS country_code,
        {json_string("stateCode")} AS state_code, {json_string("city")} AS city
    FROM {documents("post_messages", "msg_value")})
WHERE COLUMNS(*) IS NOT NULL
"""

NEWS_JSON_EXCHANGE = """
SELECT news_id AS id, title, link, description FROM news_items
WHERE title IS NOT NULL AND link IS NOT NULL AND description IS NOT NULL
"""

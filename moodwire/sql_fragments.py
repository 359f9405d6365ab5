"""DuckDB SQL fragments shared by the ``*_sql`` modules.

Those modules are reference implementations of the queries. They are as simple as possible and
share no logic with the library, so that tests can compare against independent results.
"""

LAST_WINS_LEXICON = (
    "(SELECT word, arg_max(score, line_no)::BIGINT AS score FROM lexicon GROUP BY word)"
)
ALL_LEXICON_ENTRIES = "(SELECT word, score::BIGINT AS score FROM lexicon)"

IS_CLEAN = """retweeted_status_id IS NULL AND place IS NOT NULL AND text IS NOT NULL
    AND author.lang IS NOT NULL"""
POSTS = "(SELECT * FROM statuses WHERE retweeted_status_id IS NULL)"
CLEAN_POSTS = f"(SELECT * FROM statuses WHERE {IS_CLEAN})"
CLEAN_POSTS_NOT_EN = (
    f"(SELECT * FROM statuses WHERE {IS_CLEAN} AND author.lang <> 'en')"
)
FIRST_DELIVERIES = (
    "(SELECT DISTINCT ON (status_id) * FROM statuses ORDER BY received_at)"
)
LAST_DELIVERIES = (
    "(SELECT DISTINCT ON (status_id) * FROM statuses ORDER BY received_at DESC)"
)
FIRST_POSTS = f"(SELECT * FROM {FIRST_DELIVERIES} WHERE retweeted_status_id IS NULL)"
LAST_POSTS = f"(SELECT * FROM {LAST_DELIVERIES} WHERE retweeted_status_id IS NULL)"
LABELED_EXAMPLES = "(SELECT * FROM labeled_posts WHERE polarity IN ('negative', 'neutral', 'positive'))"

ALL_TAGS = (
    "list_sort(list_distinct(coalesce([tag.text FOR tag IN entities.hashtags], [])))"
)
HASHTAGS = f"[name FOR name IN {ALL_TAGS} IF name <> '']"
POLARITY = """CASE WHEN sentiment > 0 THEN 'positive' WHEN sentiment < 0 THEN 'negative'
    ELSE 'neutral' END"""
EMOTION_SUMS = "count(*) AS n_posts, sum(sentiment)::BIGINT AS sentiment, sum(passion)::BIGINT AS passion"
EMOTION_MEANS = "avg(sentiment) AS mean_sentiment, avg(passion) AS mean_passion"


def words(text: str = "text", pattern: str = "[a-z0-9_]+") -> str:
    """Return SQL that tokenizes text into a list of lowercase words."""
    return f"regexp_extract_all(lower(coalesce({text}, '')), '{pattern}')"


def day(timestamp: str) -> str:
    """Return SQL for the UTC date of a timestamp."""
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


def floor_timestamp(timestamp: str, seconds: int) -> str:
    """Return SQL that rounds a timestamp down to a multiple of ``seconds``."""
    return f"to_timestamp(floor(epoch_us({timestamp}) / {seconds}e6) * {seconds})"


def scored(relation: str, text: str = "text", entries: str = LAST_WINS_LEXICON) -> str:
    """Return a subquery that adds ``row_no``, ``sentiment``, ``passion`` and ``n_hits`` to each row."""
    return f"""(
        WITH numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM {relation}),
        tokens AS (SELECT row_no, unnest({words(text)}) AS word FROM numbered),
        hits AS (
            SELECT row_no, sum(score) AS signed, sum(abs(score)) AS unsigned, count(*) AS n
            FROM tokens JOIN {entries} USING (word) GROUP BY row_no)
        SELECT numbered.*, coalesce(signed, 0)::BIGINT AS sentiment,
            coalesce(unsigned, 0)::BIGINT AS passion, coalesce(n, 0) AS n_hits
        FROM numbered LEFT JOIN hits USING (row_no))"""


def company_mentions(posts: str) -> str:
    """Return a subquery with one row per scored post and ``company`` it mentions."""
    return f"""(
        WITH terms AS (
            SELECT company, unnest([lower(company), lower(keyword)]) AS term FROM companies),
        tokens AS (SELECT *, unnest({words()}) AS term FROM {scored(posts)})
        SELECT DISTINCT ON (row_no, company) * FROM tokens JOIN terms USING (term))"""


def place_name_part(
    part_index: int,
    place_type: str = "place.place_type",
    name: str = "place.name",
    full_name: str = "place.full_name",
) -> str:
    """Return SQL for the city (part 1) or state (part 2) of a place, defaulting to ``''``."""
    parts = rf"regexp_split_to_array({full_name}, '[\t-\r ]*,[\t-\r ]*')"
    return f"""CASE WHEN {place_type} = 'city' AND {parts}[1] = coalesce({name}, '')
        AND {parts}[2] <> '' AND len([p FOR p IN {parts}[3:] IF p <> '']) = 0
        THEN {parts}[{part_index}] ELSE '' END"""


def documents(table: str, json_column: str) -> str:
    """Return a subquery that parses ``json_column`` into ``doc``, which is null for invalid JSON."""
    return f"(SELECT *, CASE WHEN json_valid({json_column}) THEN {json_column}::JSON END AS doc FROM {table})"


def json_string(path: str, doc: str = "doc") -> str:
    """Return SQL that extracts the JSON string at a path, or null for any other value."""
    return f"CASE WHEN json_type({doc}, '$.{path}') = 'VARCHAR' THEN {doc} ->> '$.{path}' END"


def json_integer(path: str) -> str:
    """Return SQL that extracts the 64-bit JSON integer at a path, or null for any other value."""
    return f"""CASE WHEN json_type(doc, '$.{path}') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(doc ->> '$.{path}' AS BIGINT) END"""


def json_boolean(path: str) -> str:
    """Return SQL that extracts the JSON boolean at a path, or null for any other value."""
    return f"CASE WHEN json_type(doc, '$.{path}') = 'BOOLEAN' THEN (doc ->> '$.{path}')::BOOL END"


def flatten_posts(statuses: str) -> str:
    """Return a subquery that flattens statuses into the ten post fields."""
    return f"""(
        SELECT status_id::VARCHAR AS id, text, retweet_count,
            author.followers_count AS follower_count, author.lang AS lang, {ALL_TAGS} AS hashtags,
            retweeted_status_id IS NOT NULL AS retweet, coalesce(place.country, '') AS country_code,
            {place_name_part(2)} AS state_code, {place_name_part(1)} AS city
        FROM {statuses})"""

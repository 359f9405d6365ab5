"""Parse raw article-search API responses into article records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodwire.functions import strict_json
from moodwire.operators.columns import with_column_computed_once

ARTICLE_FIELDS = (
    *("response_id", "doc_no", "lead_paragraph", "abstract"),
    *("headline", "news_desk", "byline", "pub_day"),
)
SEARCHED_FIELDS = ("headline", "abstract", "lead_paragraph")
DATE_PREFIX_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}"


def parse_responses(responses: DataFrame) -> DataFrame:
    """Add a parsed ``docs`` array to each response, and a reject ``reason`` if it is invalid JSON.

    ``docs`` is read from the top level of the body, falling back to ``response.docs``. Non-object
    elements become null. ``body`` is retained only for responses that are not valid JSON.
    """
    document = F.col("_document")
    docs = F.coalesce(
        strict_json.get_array(document, "docs"),
        strict_json.get_array(document, "response.docs"),
    )
    parsed = strict_json.with_parsed_json(responses, "_document", "body")
    return (
        with_column_computed_once(parsed, "docs", F.transform(docs, _parse_article))
        .withColumn("reason", F.when(document.isNull(), "not_json"))
        .withColumn("body", F.when(document.isNull(), F.col("body")))
        .drop("_document")
    )


def extract_articles_and_rejects(responses: DataFrame) -> DataFrame:
    """Return one row per article, plus one with ``body`` and ``reason`` per non-JSON response."""
    exploded = responses.select("*", F.posexplode_outer("docs").alias("doc_no", "doc"))
    articles_and_rejects = exploded.filter(
        F.col("doc").isNotNull() | F.col("reason").isNotNull()
    )
    return articles_and_rejects.select("*", "doc.*").drop("docs", "doc")


def articles(responses: DataFrame) -> DataFrame:
    """Return one row per article in the parsed responses, with its zero-based index ``doc_no``."""
    return (
        extract_articles_and_rejects(responses)
        .filter(F.col("reason").isNull())
        .select(*ARTICLE_FIELDS)
    )


def _parse_article(doc: Column) -> Column:
    def get_string(*paths: str) -> Column:
        return F.coalesce(*(strict_json.string(doc, path) for path in paths)).alias(
            paths[0]
        )

    pub_day = F.regexp_extract(
        strict_json.string(doc, "pub_date"), DATE_PREFIX_PATTERN, 0
    ).try_cast("date")
    fields = F.struct(
        get_string("lead_paragraph"),
        get_string("abstract"),
        get_string("headline", "headline.main"),
        get_string("news_desk"),
        get_string("byline", "byline.original"),
        pub_day.alias("pub_day"),
    )
    return F.when(strict_json.is_object(doc), fields)

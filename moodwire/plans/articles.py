"""Jobs and reports over landed article-search responses."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire.functions.text import null_to_empty
from moodwire.operators.mentions import match_company_keywords
from moodwire.operators.scoring import Lexicon
from moodwire.sources.articles import (
    ARTICLE_FIELDS,
    SEARCHED_FIELDS,
    articles,
    extract_articles_and_rejects,
    parse_responses,
)
from moodwire.sources.tables import Tables
from moodwire.storage.outputs import overwrite_table, write_validated_table
from moodwire.storage.scratch import new_scratch_dir

# Default search parameters.
DEFAULT_TERM = "apple"
DEFAULT_FIRST_DAY = date(2015, 6, 10)
DEFAULT_LAST_DAY = date(2015, 6, 11)


def write_articles(responses: DataFrame, output: str) -> DataFrame:
    """Write one row per article to ``articles``, quarantining responses with invalid JSON."""
    validated = extract_articles_and_rejects(parse_responses(responses))
    return write_validated_table(
        validated, output, "articles", ARTICLE_FIELDS, responses.columns
    ).table


def search(
    articles_df: DataFrame, term: str, first_day: date, last_day: date
) -> DataFrame:
    """Return articles in the inclusive date range that contain ``term``, ignoring case."""
    texts = F.array(*map(F.lower, SEARCHED_FIELDS))
    has_term = F.exists(texts, lambda text: text.contains(F.lower(F.lit(term))))
    return articles_df.filter(
        F.col("pub_day").between(first_day, last_day) & has_term
    ).drop("pub_day")


def write_search(
    responses: DataFrame,
    output: str,
    term: str = DEFAULT_TERM,
    first_day: date = DEFAULT_FIRST_DAY,
    last_day: date = DEFAULT_LAST_DAY,
) -> DataFrame:
    """Search the articles in the responses and write the matches to ``matching_articles``."""
    matches = search(articles(parse_responses(responses)), term, first_day, last_day)
    return overwrite_table(matches, output, "matching_articles")


def aggregate_sentiment_by_desk(
    articles_df: DataFrame, companies: DataFrame, lexicon: Lexicon
) -> DataFrame:
    """Aggregate article count and sentiment by company and news desk, matching on company keyword.

    Only the lead paragraph is scored. Articles returned by multiple searches are deduplicated.
    """
    content_cols = [*SEARCHED_FIELDS, "news_desk"]
    deduplicated = articles_df.select(
        *(null_to_empty(name).alias(name) for name in content_cols)
    ).distinct()
    scored = lexicon.score(deduplicated, "lead_paragraph")
    return (
        match_company_keywords(
            scored.select(*content_cols, "sentiment"), SEARCHED_FIELDS, companies
        )
        .groupBy("company", "news_desk")
        .agg(
            F.count("*").alias("n_articles"),
            F.sum("sentiment").alias("total_sentiment"),
        )
    )


def article_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landed responses into a table with one row per article."""
    responses = Tables(spark, data_dir)["search_responses"]
    return write_articles(responses, new_scratch_dir(spark, "articles"))


def article_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landed articles that match the default search."""
    responses = Tables(spark, data_dir)["search_responses"]
    return write_search(responses, new_scratch_dir(spark, "article-search"))


def company_article_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report article sentiment by watched company and news desk."""
    tables = Tables(spark, data_dir)
    articles_df = articles(parse_responses(tables["search_responses"]))
    return aggregate_sentiment_by_desk(
        articles_df, tables["companies"], Lexicon.last_wins(tables["lexicon"])
    )

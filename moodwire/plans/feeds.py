"""Ingestion jobs and reports for raw headline feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire.functions.measures import total
from moodwire.functions.text import is_nonblank
from moodwire.operators.scoring import Lexicon, has_hit
from moodwire.sources.feeds import (
    NEWS_FIELDS,
    entries,
    extract_news_and_rejects,
    parse_feeds,
)
from moodwire.sources.tables import Tables
from moodwire.storage.outputs import overwrite_table, write_validated_table
from moodwire.storage.scratch import new_scratch_dir


def write_news_sentiment(
    fetches: DataFrame, lexicon: Lexicon, output: str, company: str | None = None
) -> DataFrame:
    """Score the feeds, optionally filtered to ``company``, and return totals per company.

    Writes ``scored_news`` and ``company_totals``, quarantining unparseable feeds. Stories are not
    deduplicated across fetches, and a company with no feed entries gets totals of 0.
    """
    if company is not None:
        fetches = fetches.filter(F.col("company") == company)
    validated = lexicon.score(
        extract_news_and_rejects(parse_feeds(fetches)), "description"
    )
    output_columns = [*NEWS_FIELDS, "sentiment", "n_hits"]
    scored = write_validated_table(
        validated, output, "scored_news", output_columns, fetches.columns
    ).table
    totals = (
        scored.select("company", "sentiment", "n_hits")
        .unionByName(fetches.select("company"), allowMissingColumns=True)
        .groupBy("company")
        .agg(
            F.count("n_hits").alias("n_news"),
            F.count_if(has_hit()).alias("n_scored"),
            total("sentiment").alias("total_sentiment"),
        )
    )
    return overwrite_table(totals, output, "company_totals")


def write_news(fetches: DataFrame, output: str) -> DataFrame:
    """Write feed entries to ``news``, quarantining unparseable feeds.

    The output is range-partitioned and sorted by company, so company filters can skip most data.
    """
    validated = extract_news_and_rejects(
        parse_feeds(fetches.repartitionByRange("company", "feed_id"))
    )
    sort_columns = ["company", "id"]
    return write_validated_table(
        validated, output, "news", NEWS_FIELDS, fetches.columns, sort_columns
    ).table


def select_nonblank_descriptions(fetches: DataFrame) -> DataFrame:
    """Return the raw, untrimmed entry descriptions, excluding null and blank ones."""
    nonblank_entries = entries(parse_feeds(fetches)).filter(
        is_nonblank(F.col("description"))
    )
    return nonblank_entries.select("feed_id", "entry_no", "company", "description")


def aggregate_feed_health(fetches: DataFrame) -> DataFrame:
    """Count unparseable fetches, empty fetches and entries without a description per company."""
    is_valid = F.col("reason").isNull()
    n_entries = F.size("entries")
    entries_without_description = F.filter(
        "entries", lambda entry: entry.description.isNull()
    )
    return (
        parse_feeds(fetches)
        .groupBy("company")
        .agg(
            F.count("*").alias("n_fetches"),
            F.count("reason").alias("n_bad"),
            F.count_if(is_valid & (n_entries == 0)).alias("n_empty"),
            F.sum(n_entries).alias("n_entries"),
            F.sum(F.size(entries_without_description)).alias("n_undescribed"),
            F.max(F.when(is_valid, F.col("fetched_at"))).alias("last_good_at"),
        )
    )


def company_news_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the raw feeds, then write and return the total news sentiment per company."""
    tables = Tables(spark, data_dir)
    output = new_scratch_dir(spark, "news-sentiment")
    return write_news_sentiment(
        tables["feed_fetches"], Lexicon.summed(tables["lexicon"]), output
    )


def news_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all companies' feed entries as news records with stable ids."""
    fetches = Tables(spark, data_dir)["feed_fetches"]
    return write_news(fetches, new_scratch_dir(spark, "news")).drop("fetched_at")


def feed_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every parsed feed entry unmodified, with null for missing elements."""
    return entries(parse_feeds(Tables(spark, data_dir)["feed_fetches"]))


def feed_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-blank entry descriptions in each company's feeds."""
    return select_nonblank_descriptions(Tables(spark, data_dir)["feed_fetches"])


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-company counts of unparseable feeds, empty feeds and missing descriptions."""
    return aggregate_feed_health(Tables(spark, data_dir)["feed_fetches"])

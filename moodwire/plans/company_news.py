"""Company news reports. Unless noted otherwise, a story is counted each time it is fetched."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodwire.functions.measures import polarity
from moodwire.functions.text import fingerprint
from moodwire.functions.times import utc_day
from moodwire.operators.joins import lookup_join
from moodwire.operators.ranking import earliest, top_k_per_group
from moodwire.operators.scoring import Lexicon, explode_words
from moodwire.sources.tables import Tables

TREND_DAYS = 7
TOP_STORIES = 3
TOP_WORDS = 10


def compute_daily_trend(news: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Compute gap-filled daily news sentiment per company, with a 7-day mean and running total."""
    daily_totals = (
        lexicon.score(news, "description")
        .groupBy("company", utc_day("fetched_at").alias("day"))
        .agg(F.count("*").alias("n_news"), F.sum("sentiment").alias("sentiment"))
    )
    next_day = F.lead("day").over(Window.partitionBy("company").orderBy("day"))
    has_news = F.col("news_day") == F.col("day")
    gap_filled = (
        daily_totals.withColumn("until", F.coalesce(F.date_sub(next_day, 1), "day"))
        .withColumn("news_day", F.explode(F.sequence("day", "until")))
        .select(
            "company",
            "news_day",
            *(
                F.when(has_news, F.col(c)).otherwise(0).alias(c)
                for c in ("n_news", "sentiment")
            ),
        )
    )
    running_window = Window.partitionBy("company").orderBy("news_day")
    week_window = running_window.rowsBetween(1 - TREND_DAYS, 0)
    return gap_filled.withColumns(
        {
            "mean_7d": F.try_divide(
                F.sum("sentiment").over(week_window), F.sum("n_news").over(week_window)
            ),
            "running_sentiment": F.sum("sentiment").over(running_window),
        }
    )


def rank_in_sector(
    news: DataFrame, companies: DataFrame, lexicon: Lexicon
) -> DataFrame:
    """Rank watched companies by mean sentiment within each sector, omitting those without news."""
    totals = (
        lexicon.score(news, "description")
        .groupBy("company")
        .agg(F.count("*").alias("n_news"), F.sum("sentiment").alias("sentiment"))
        .join(companies.select("company", "sector").fillna("", ["sector"]), "company")
        .withColumn("mean_sentiment", F.col("sentiment") / F.col("n_news"))
    )
    by_sector = Window.partitionBy("sector")
    return totals.select(
        "company",
        "sector",
        "n_news",
        "mean_sentiment",
        (F.sum("sentiment").over(by_sector) / F.sum("n_news").over(by_sector)).alias(
            "sector_mean"
        ),
        F.rank().over(by_sector.orderBy(F.desc("mean_sentiment"))).alias("sector_rank"),
    )


def get_top_stories(
    news: DataFrame, lexicon: Lexicon, k: int = TOP_STORIES
) -> DataFrame:
    """Return each company's ``k`` most positive and ``k`` most negative stories.

    Each company's records are deduplicated by description, keeping the one fetched first.
    """
    non_neutral = (
        lexicon.score(news, "description")
        .filter(F.col("sentiment") != 0)
        .withColumn("story", fingerprint("description"))
        .select("company", "story", "fetched_at", "news_id", "title", "sentiment")
    )
    stories = earliest(
        non_neutral, ["company", "story"], F.struct("fetched_at", "news_id")
    )
    with_direction = stories.withColumn("direction", polarity(F.col("sentiment")))
    order_by = [F.abs("sentiment").desc(), "news_id"]
    top = top_k_per_group(with_direction, ["company", "direction"], order_by, k)
    return top.select(
        "company", "direction", "rank_no", "news_id", "title", "sentiment"
    )


def get_top_driver_words(
    news: DataFrame, lexicon: Lexicon, k: int = TOP_WORDS
) -> DataFrame:
    """Return each company's top ``k`` words by absolute contribution to its news sentiment."""
    occurrences = explode_words(news, ["company", "news_id"], "description")
    contributions = (
        lookup_join(occurrences, lexicon.entries.filter(F.col("value") != 0), ["word"])
        .groupBy("company", "word")
        .agg(
            F.count("*").alias("n_uses"),
            F.count_distinct("news_id").alias("n_news"),
            F.sum("value").alias("contribution"),
        )
    )
    top = top_k_per_group(
        contributions, ["company"], [F.abs("contribution").desc(), "word"], k
    )
    return top.select("company", "rank_no", "word", "n_uses", "n_news", "contribution")


def company_sentiment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each company's daily news sentiment trend."""
    tables = Tables(spark, data_dir)
    return compute_daily_trend(
        tables["news_items"], Lexicon.last_wins(tables["lexicon"])
    )


def sector_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank companies within their sector by mean news sentiment."""
    tables = Tables(spark, data_dir)
    lexicon = Lexicon.last_wins(tables["lexicon"])
    return rank_in_sector(tables["news_items"], tables["companies"], lexicon)


def company_top_stories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each company's three most positive and three most negative stories."""
    tables = Tables(spark, data_dir)
    return get_top_stories(tables["news_items"], Lexicon.last_wins(tables["lexicon"]))


def company_driver_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each company's top ten news sentiment words, summing duplicate lexicon entries."""
    tables = Tables(spark, data_dir)
    return get_top_driver_words(tables["news_items"], Lexicon.summed(tables["lexicon"]))

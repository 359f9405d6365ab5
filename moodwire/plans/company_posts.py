"""Post sentiment reports for watched companies, including comparisons with company news.

A post counts in full for every company it mentions.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodwire.functions.measures import or_zero, total
from moodwire.functions.times import MICROSECOND, is_on_day, shift_time, utc_day
from moodwire.operators import posts
from moodwire.operators.emotion import (
    MEASURES,
    merge_summaries,
    aggregate_emotion,
    with_means,
)
from moodwire.operators.joins import salted_join
from moodwire.operators.mentions import WatchList, explode_companies
from moodwire.operators.scoring import Lexicon
from moodwire.operators.timeline import with_running_totals
from moodwire.sources.tables import Tables
from moodwire.storage.outputs import overwrite_table, overwrite_daily_partitions
from moodwire.storage.scratch import checkpoint, new_scratch_dir

BASELINE_DAYS = 7
SPIKE_THRESHOLD_STDDEVS = 3
MAX_LAG_DAYS = 2
MIN_PAIRED_DAYS = 3
REACTION_WINDOW = timedelta(hours=6)


def write_company_emotion(
    statuses: DataFrame,
    companies: DataFrame,
    lexicon: Lexicon,
    output: str,
    company: str | None = None,
) -> DataFrame:
    """Write post emotion metrics for one or all watched companies to ``company_emotion``."""
    if company is not None:
        companies = companies.filter(F.col("company") == company)
    mentions = WatchList(companies).scored_mentions(
        posts.select_post_texts(statuses), lexicon
    )
    totals = companies.select("company").join(
        aggregate_emotion(mentions, ["company"]), "company", "left"
    )
    return overwrite_table(
        with_means(totals.fillna(0, MEASURES)), output, "company_emotion"
    )


def company_days(
    statuses: DataFrame, news: DataFrame, watched: WatchList, lexicon: Lexicon
) -> DataFrame:
    """Aggregate news and post counts and sentiment by company and day.

    News is dated by ``fetched_at`` and posts by ``created_at``.
    """
    news_metrics = lexicon.score(watched.only_watched(news), "description").select(
        "company",
        utc_day("fetched_at").alias("report_day"),
        F.lit(1).alias("n_news"),
        F.col("sentiment").alias("news_sentiment"),
    )
    post_metrics = watched.scored_mentions(
        posts.select_post_texts(statuses, "created_at"), lexicon
    ).select(
        "company",
        utc_day("created_at").alias("report_day"),
        F.lit(1).alias("n_posts"),
        F.col("sentiment").alias("post_sentiment"),
    )
    combined = news_metrics.unionByName(post_metrics, allowMissingColumns=True)
    return merge_summaries(combined, ["company", "report_day"])


def write_company_days(
    statuses: DataFrame,
    news: DataFrame,
    watched: WatchList,
    lexicon: Lexicon,
    output: str,
    day: date | None = None,
) -> DataFrame:
    """Write ``company_days`` partitioned by day. If ``day`` is set, read and overwrite only it."""
    if day is not None:
        statuses = statuses.filter(is_on_day(F.col("created_at"), day))
        news = news.filter(is_on_day(F.col("fetched_at"), day))
    daily_totals = company_days(statuses, news, watched, lexicon)
    return overwrite_daily_partitions(
        daily_totals, output, "company_days", "report_day", day
    )


def detect_sentiment_spikes(
    statuses: DataFrame, watched: WatchList, lexicon: Lexicon
) -> DataFrame:
    """Return the days when a company's post sentiment is an outlier against the previous week.

    Days without posts count as 0 in the baseline. The first week of data is excluded because it
    has no complete baseline.
    """
    daily_totals = (
        watched.scored_mentions(
            posts.select_post_texts(statuses, "created_at"), lexicon
        )
        .groupBy("company", posts.created_day())
        .agg(F.sum("sentiment").alias("sentiment"))
    )
    n = BASELINE_DAYS
    day_window = Window.partitionBy("company").orderBy(F.unix_date("created_day"))
    baseline_window = day_window.rangeBetween(-n, -1)
    # Use exact integer arithmetic so that rounding never flags a day exactly on the threshold.
    value = F.col("sentiment").cast("decimal(17)")
    baseline_sum, sum_of_squares = (
        or_zero(F.sum(term).over(baseline_window)) for term in (value, value * value)
    )
    scaled_deviation = F.col("departure")
    scaled_variance = F.col("spread")
    first_day = statuses.agg(utc_day(F.min("created_at"))).scalar()
    return (
        daily_totals.withColumns(
            {
                "baseline_mean": baseline_sum.cast("double") / n,
                "departure": n * value - baseline_sum,
                "spread": n * sum_of_squares - baseline_sum * baseline_sum,
            }
        )
        .filter((F.datediff("created_day", first_day) >= n) & (scaled_variance > 0))
        .filter(
            (n - 1) * scaled_deviation * scaled_deviation
            > SPIKE_THRESHOLD_STDDEVS**2 * n * scaled_variance
        )
        .withColumn(
            "z_score",
            scaled_deviation / F.sqrt(scaled_variance.cast("double") * n / (n - 1)),
        )
        .drop("departure", "spread")
    )


def compute_lag_correlations(
    daily_totals: DataFrame, max_lag: int = MAX_LAG_DAYS
) -> DataFrame:
    """Correlate news sentiment with post sentiment at lags from ``-max_lag`` to ``max_lag`` days.

    ``daily_totals`` is the output of :func:`company_days`. A positive lag means posts follow news.
    """
    day_window = Window.partitionBy("company").orderBy(F.unix_date("report_day"))
    post_sentiment = F.max(F.when(F.col("n_posts") > 0, F.col("post_sentiment")))
    lagged = [
        post_sentiment.over(day_window.rangeBetween(n, n))
        for n in range(-max_lag, max_lag + 1)
    ]
    x, y = F.col("news_sentiment"), F.col("later")
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    pearson = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return (
        daily_totals.withColumn("by_lag", F.array(*lagged))
        .select(
            "company", "n_news", x, F.posexplode("by_lag").alias("position", "later")
        )
        .filter((F.col("n_news") > 0) & y.isNotNull())
        .groupBy("company", (F.col("position") - max_lag).alias("lag_days"))
        .agg(
            F.count("*").alias("n_days"),
            F.when(both_vary, F.round(pearson, 6)).alias("correlation"),
        )
        .filter(F.col("n_days") >= MIN_PAIRED_DAYS)
    )


def compute_news_reactions(
    statuses: DataFrame,
    news: DataFrame,
    watched: WatchList,
    lexicon: Lexicon,
    window_size: timedelta = REACTION_WINDOW,
) -> DataFrame:
    """Aggregate a company's post count and sentiment in the windows before and after its news.

    To avoid a range join between posts and news, each company's running totals are evaluated at
    the three boundaries of the two windows. The differences give the totals for each window.
    """
    tagged = watched.tag_and_score(
        posts.select_post_versions(statuses, "created_at"), lexicon
    )
    mentions = explode_companies(posts.keep_first_versions(tagged))
    totals_by_time = mentions.groupBy("company", F.col("created_at").alias("at")).agg(
        F.count("*").alias("n"), F.sum("sentiment").alias("sentiment")
    )
    news = watched.only_watched(news).select("news_id", "company", "fetched_at")
    # Windows are half-open, [start, end), so totals are evaluated just before each boundary.
    boundaries = (
        news.select("company", "fetched_at")
        .distinct()
        .withColumn("edge", F.explode(F.lit([-1, 0, 1])))
        .withColumn(
            "at",
            shift_time(
                shift_time("fetched_at", window_size, F.col("edge")), -MICROSECOND
            ),
        )
    )
    timeline = checkpoint(
        totals_by_time.unionByName(boundaries, allowMissingColumns=True)
    )
    running_totals = with_running_totals(
        timeline, ["company"], "at", {"n_so_far": "n", "sentiment_so_far": "sentiment"}
    )

    def get_total_at(boundary: int, measure: str) -> Column:
        return total(F.when(F.col("edge") == boundary, F.col(f"{measure}_so_far")))

    window_aggs = [
        (get_total_at(start + 1, measure) - get_total_at(start, measure)).alias(
            f"{measure}_{side}"
        )
        for side, start in (("before", -1), ("after", 0))
        for measure in ("n", "sentiment")
    ]
    reactions = (
        running_totals.filter("edge is not null")
        .groupBy("company", "fetched_at")
        .agg(*window_aggs)
    )
    return salted_join(news, reactions, ["company", "fetched_at"]).select(
        "news_id", *reactions.columns
    )


def compute_reach_weighted_sentiment(
    statuses: DataFrame, watched: WatchList, lexicon: Lexicon
) -> DataFrame:
    """Compute daily mean post sentiment per company: unweighted, follower- and retweet-weighted.

    The latest delivery of each post is used because it has the most recent counts.
    """

    def clamp_non_negative(count_col: str) -> Column:
        return F.greatest(count_col, F.lit(0))

    def weighted_mean(weight: Column) -> Column:
        decimal_weight = weight.cast("decimal(19)")
        return F.try_divide(
            F.sum(decimal_weight * F.col("sentiment")).cast("double"),
            F.sum(decimal_weight),
        )

    versions = posts.select_post_versions(
        statuses,
        posts.created_day(),
        clamp_non_negative("author.followers_count").alias("followers"),
        clamp_non_negative("retweet_count").alias("retweets"),
    )
    return (
        explode_companies(
            posts.keep_last_versions(watched.tag_and_score(versions, lexicon))
        )
        .groupBy("company", "created_day")
        .agg(
            F.count("*").alias("n_posts"),
            F.sum("followers").alias("reach"),
            F.avg("sentiment").alias("mean_sentiment"),
            weighted_mean(F.col("followers")).alias("follower_weighted"),
            weighted_mean(F.col("retweets") + 1).alias("retweet_weighted"),
        )
    )


def _load_watch_list_and_lexicon(tables: Tables) -> tuple[WatchList, Lexicon]:
    return WatchList(tables["companies"]), Lexicon.last_wins(tables["lexicon"])


def company_post_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report emotion metrics across all posts that mention each watched company."""
    tables = Tables(spark, data_dir)
    output = new_scratch_dir(spark, "company-emotion")
    lexicon = Lexicon.last_wins(tables["lexicon"])
    return write_company_emotion(
        tables["statuses"], tables["companies"], lexicon, output
    )


def company_daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily news sentiment and post sentiment for each watched company."""
    tables = Tables(spark, data_dir)
    output = new_scratch_dir(spark, "company-days")
    lookups = _load_watch_list_and_lexicon(tables)
    return write_company_days(
        tables["statuses"], tables["news_items"], *lookups, output
    )


def company_sentiment_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the days when a company's post sentiment deviates sharply from the previous week."""
    tables = Tables(spark, data_dir)
    return detect_sentiment_spikes(
        tables["statuses"], *_load_watch_list_and_lexicon(tables)
    )


def news_post_lag_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each company's news sentiment leads or lags its post sentiment."""
    tables = Tables(spark, data_dir)
    lookups = _load_watch_list_and_lexicon(tables)
    return compute_lag_correlations(
        company_days(tables["statuses"], tables["news_items"], *lookups)
    )


def news_reaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report post count and sentiment in the six hours before and after each company news item."""
    tables = Tables(spark, data_dir)
    return compute_news_reactions(
        tables["statuses"], tables["news_items"], *_load_watch_list_and_lexicon(tables)
    )


def reach_weighted_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each company's daily post sentiment, weighted by the reach of each post."""
    tables = Tables(spark, data_dir)
    return compute_reach_weighted_sentiment(
        tables["statuses"], *_load_watch_list_and_lexicon(tables)
    )

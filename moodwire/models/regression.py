"""Regression models with few features. Only aggregated sums of products reach the driver."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodwire.functions.measures import total
from moodwire.operators import posts
from moodwire.operators.mentions import WatchList
from moodwire.operators.scoring import Lexicon
from moodwire.plans.company_posts import company_days
from moodwire.sources.tables import Tables, create_local_dataframe
from moodwire.storage.scratch import checkpoint, checkpoint_with_metrics

ODDS_SCHEMA = "term string, coefficient double, n_posts bigint"


def fit_retweet_odds(statuses: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Fit a logistic regression predicting whether a post's latest version has been retweeted.

    Returns one row per coefficient. The L2 penalty is half the sum of the squared coefficients,
    excluding the intercept. The result is empty unless both classes are present.
    """
    is_tagged = (F.size(posts.hashtags()) > 0).alias("is_tagged")
    versions = posts.select_post_versions(
        statuses, "retweet_count", "author.followers_count", is_tagged
    )
    latest = posts.keep_last_versions(lexicon.score(versions))
    features = {
        "followers": F.log1p("followers_count"),
        "passion": F.log1p("passion"),
        "negative": (F.col("sentiment") < 0).cast("double"),
        "tagged": F.col("is_tagged").cast("double"),
    }
    # Collapse posts with the same features and label into one weighted example to speed up
    # each solver iteration.
    examples, metrics = checkpoint_with_metrics(
        latest.filter((F.col("retweet_count") >= 0) & (F.col("followers_count") >= 0))
        .withColumns({**features, "label": (F.col("retweet_count") > 0).cast("int")})
        .groupBy(*features, "label")
        .count(),
        n_posts=total("count"),
        n_retweeted=total(F.col("count") * F.col("label")),
    )
    n_posts = metrics["n_posts"]
    coefficients = {}
    if 0 < metrics["n_retweeted"] < n_posts:
        model = LogisticRegression(
            weightCol="count",
            regParam=1 / n_posts,
            standardization=False,
            maxIter=500,
            tol=1e-10,
        ).fit(
            VectorAssembler(inputCols=list(features), outputCol="features").transform(
                examples
            )
        )
        coefficients = {
            "intercept": model.intercept,
            **dict(zip(features, model.coefficients)),
        }
    rows = [(term, float(value), n_posts) for term, value in coefficients.items()]
    return create_local_dataframe(statuses.sparkSession, rows, ODDS_SCHEMA)


def forecast_mood(daily_stats: DataFrame) -> DataFrame:
    """Forecast the next day's mean post sentiment from each day's mean post and news sentiment.

    ``daily_stats`` holds daily counts and sums per company. A single ridge regression is fitted
    across all companies.
    """
    next_day_window = (
        Window.partitionBy("company")
        .orderBy(F.unix_date("report_day"))
        .rangeBetween(1, 1)
    )
    daily_means = checkpoint(
        daily_stats.select(
            "company",
            "report_day",
            F.try_divide("post_sentiment", "n_posts").alias("post_mean"),
            F.try_divide("news_sentiment", "n_news").alias("news_mean"),
        )
        .withColumn("outcome", F.max("post_mean").over(next_day_window))
        .dropna(subset=["post_mean", "news_mean"])
    )
    features = [F.lit(1.0), F.col("post_mean"), F.col("news_mean")]
    weights = _fit_ridge(
        daily_means.dropna(subset="outcome"), features, F.col("outcome")
    )
    forecast = sum(weight * feature for weight, feature in zip(weights, features))
    return daily_means.drop("outcome").withColumn("forecast", forecast)


def _fit_ridge(
    df: DataFrame, features: Sequence[Column], target: Column
) -> list[float]:
    """Solve the normal equations for ridge regression weights, with an L2 penalty of 1."""
    products = [
        total(left * right) for left in features for right in (*features, target)
    ]
    sums = np.array(df.agg(*products).first()).reshape(len(features), -1)
    return np.linalg.solve(sums[:, :-1] + np.eye(len(features)), sums[:, -1]).tolist()


def retweet_odds_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of followers, passion, negativity and hashtags on retweet odds."""
    tables = Tables(spark, data_dir)
    return fit_retweet_odds(tables["statuses"], Lexicon.last_wins(tables["lexicon"]))


def company_mood_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each company's mean post sentiment for the next day."""
    tables = Tables(spark, data_dir)
    watch_list = WatchList(tables["companies"])
    lexicon = Lexicon.last_wins(tables["lexicon"])
    return forecast_mood(
        company_days(tables["statuses"], tables["news_items"], watch_list, lexicon)
    )

"""Column expressions for sentiment and passion scores."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

POLARITIES = ("negative", "neutral", "positive")

# Display format for an emotion: count, mean passion and mean sentiment.
EMOTION_LABEL_FORMAT = "Emotion(count=%d, passionScore=%s, sentimentScore=%s)"


def polarity(sentiment: Column) -> Column:
    """Label a sentiment score as positive, negative or neutral based on its sign."""
    return (
        F.when(sentiment > 0, "positive")
        .when(sentiment < 0, "negative")
        .otherwise("neutral")
    )


def or_zero(number: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(number, F.lit(0))


def total(number: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return or_zero(F.sum(number))


def emotion_label(count: Column, sentiment_sum: Column, passion_sum: Column) -> Column:
    """Format the count and the exact mean scores, rounded to four decimal places."""
    return F.format_string(
        EMOTION_LABEL_FORMAT,
        count,
        _exact_mean(passion_sum, count),
        _exact_mean(sentiment_sum, count),
    )


def _exact_mean(score_sum: Column, count: Column) -> Column:
    return F.round(score_sum.cast("decimal(19)") / count.cast("decimal(19)"), 4).cast(
        "string"
    )

"""Filters and projections that turn delivered statuses into posts.

A *status* row is one delivery from the stream client; a status may be delivered multiple times.
A *post* is a status that is not a retweet. A *clean* post also has a place, text and an author
language.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodwire.functions.hashtags import nonempty_tag_set, tag_set
from moodwire.functions.places import parse_city_and_state
from moodwire.functions.text import null_to_empty
from moodwire.functions.times import utc_day
from moodwire.operators.ranking import earliest, latest_per_key

# Matched scoring excludes authors whose profile language is exactly this value.
EXCLUDED_LANG = "en"

POST_SCHEMA = (
    "id string, text string, retweet_count bigint, follower_count bigint, lang string, "
    "hashtags array<string>, retweet boolean, country_code string, state_code string, city string"
)
POST_FIELDS = tuple(field.split()[0] for field in POST_SCHEMA.split(", "))


def is_original() -> Column:
    """Return whether a status is not a retweet."""
    return F.col("retweeted_status_id").isNull()


def has_place() -> Column:
    """Return whether a status has a place, even if all of the place's fields are null."""
    return F.col("place").isNotNull()


def is_complete() -> Column:
    """Return whether a status has non-null text and author language."""
    return F.col("text").isNotNull() & F.col("author.lang").isNotNull()


def is_not_in_lang(lang: str | None) -> Column:
    """Return whether the author's language differs from ``lang``. Always true if it is None."""
    return F.lit(True) if lang is None else ~F.col("author.lang").eqNullSafe(lang)


def is_clean(exclude_lang: str | None = None) -> Column:
    """Return whether a status is a clean post, optionally excluding one author language."""
    return is_original() & has_place() & is_complete() & is_not_in_lang(exclude_lang)


def post_id() -> Column:
    """Return the status ID as a decimal string."""
    return F.col("status_id").cast("string").alias("id")


def author_lang() -> Column:
    """Return the author's language, or ``''`` if unknown."""
    return null_to_empty("author.lang").alias("lang")


def country() -> Column:
    """Return the place's country name, or ``''`` if unknown."""
    return null_to_empty("place.country").alias("country")


def state_and_city() -> list[Column]:
    """Return the place's ``state_code`` and ``city``, both ``''`` unless the place is a city."""
    place = F.col("place")
    city, state = parse_city_and_state(
        place["place_type"], place["name"], place["full_name"]
    )
    return [state.alias("state_code"), city.alias("city")]


def created_day() -> Column:
    """Return the UTC date on which the status was created."""
    return utc_day("created_at").alias("created_day")


def hashtags() -> Column:
    """Return the distinct non-empty hashtags from the status's entities."""
    return nonempty_tag_set(F.col("entities.hashtags.text"))


def flatten(statuses: DataFrame) -> DataFrame:
    """Flatten each status that has a place into the ten post columns.

    ``country_code`` holds the country name here, whereas posts from a JSON archive hold the code.
    """
    return statuses.filter(has_place()).select(
        post_id(),
        "text",
        "retweet_count",
        F.col("author.followers_count").alias("follower_count"),
        "author.lang",
        tag_set(F.col("entities.hashtags.text")).alias("hashtags"),
        (~is_original()).alias("retweet"),
        country().alias("country_code"),
        *state_and_city(),
    )


def clean_posts(statuses: DataFrame, exclude_lang: str | None = None) -> DataFrame:
    """Return flattened clean posts without deduplicating. Supports streaming DataFrames."""
    return flatten(statuses.filter(is_clean(exclude_lang)))


def originals(statuses: DataFrame) -> DataFrame:
    """Filter out retweets, keeping duplicate deliveries."""
    return statuses.filter(is_original())


def select_post_texts(statuses: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the given columns and ``text`` from every delivered post.

    Select nested fields here, before scoring, so that Spark can still apply nested schema pruning.
    """
    return originals(statuses).select(*columns, "text")


def select_post_versions(statuses: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the given columns and ``text`` from every delivery, ready for deduplication.

    Whether a status is a retweet depends on which delivery is kept, so retweets have their text
    set to null here instead of being dropped. Scoring before deduplicating shuffles scores rather
    than text.
    """
    text = F.when(is_original(), F.col("text")).alias("text")
    return statuses.select(
        "status_id", "received_at", *columns, text, is_original().alias("_post")
    )


def keep_first_versions(versions: DataFrame) -> DataFrame:
    """Deduplicate :func:`select_post_versions` output to the first delivery of each post."""
    return (
        earliest(versions, ["status_id"], "received_at").filter("_post").drop("_post")
    )


def keep_last_versions(versions: DataFrame) -> DataFrame:
    """Deduplicate :func:`select_post_versions` output to the latest delivery of each post."""
    return (
        latest_per_key(versions, ["status_id"], "received_at")
        .filter("_post")
        .drop("_post")
    )

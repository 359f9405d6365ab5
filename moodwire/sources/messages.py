"""JSON serialization of posts and news for exchange with other systems."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodwire.functions import strict_json
from moodwire.functions.hashtags import tag_set
from moodwire.functions.strict_json import boolean, integer, string, strings
from moodwire.operators.columns import with_struct_fields


class JsonField(NamedTuple):
    """A JSON field's key, the DataFrame column it maps to, and its strictly typed reader."""

    name: str
    column: str
    read: Callable[[Column, str], Column]


# Fields of post messages and news objects, in serialization order.
POST_MESSAGE_FIELDS = (
    JsonField("id", "id", string),
    JsonField("text", "text", string),
    JsonField("retweet_count", "retweet_count", integer),
    JsonField("followerCount", "follower_count", integer),
    JsonField("lang", "lang", string),
    JsonField("hashtags", "hashtags", strings),
    JsonField("retweet", "retweet", boolean),
    JsonField("countryCode", "country_code", string),
    JsonField("stateCode", "state_code", string),
    JsonField("city", "city", string),
)
NEWS_JSON_FIELDS = tuple(
    JsonField(name, name, string) for name in ("id", "title", "link", "description")
)


def encode(schema: Sequence[JsonField]) -> Column:
    """Serialize a row as a compact JSON object, including null fields."""
    record = F.struct(*(F.col(field.column).alias(field.name) for field in schema))
    return F.to_json(record, {"ignoreNullFields": "false"})


def decode(df: DataFrame, json_column: str, schema: Sequence[JsonField]) -> DataFrame:
    """Parse JSON into one column per field, and add a ``reason`` if it does not match the schema.

    All fields are required and types are not coerced. The reason is ``not_object`` or the name of
    the first field that is missing, null or of the wrong type. Extra fields are ignored.
    """
    document = F.col("_document")
    record = F.struct(*(f.read(document, f.name).alias(f.column) for f in schema))
    reason = F.when(~strict_json.is_object(document), "not_object")
    for field in schema:
        reason = reason.when(F.col(field.column).isNull(), field.name)
    parsed_df = strict_json.with_parsed_json(df, "_document", json_column)
    return (
        with_struct_fields(parsed_df, record)
        .withColumn("reason", reason)
        .drop("_document")
    )


def encode_posts(posts_df: DataFrame) -> DataFrame:
    """Serialize flattened posts to ``msg_key`` (the post id) and ``msg_value`` (the JSON payload)."""
    return posts_df.select(
        F.col("id").alias("msg_key"), encode(POST_MESSAGE_FIELDS).alias("msg_value")
    )


def decode_posts(messages_df: DataFrame) -> DataFrame:
    """Add the flattened post fields to each message, and a ``reason`` if it fails validation."""
    decoded_df = decode(messages_df, "msg_value", POST_MESSAGE_FIELDS)
    return decoded_df.withColumn("hashtags", tag_set(F.col("hashtags")))

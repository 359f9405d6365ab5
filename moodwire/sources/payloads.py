"""Parse the raw status stream, where each line is a JSON status, a JSON notice or invalid data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire.functions import strict_json
from moodwire.functions.hashtags import nonempty_tag_set
from moodwire.functions.places import parse_city_and_state
from moodwire.functions.strict_json import boolean, integer, string
from moodwire.functions.text import null_to_empty
from moodwire.operators.columns import with_column_computed_once
from moodwire.sources.tables import create_stream_reader

# Required fields of an archived post and their JSON types, in validation order.
REQUIRED_FIELDS = {
    "id_str": string,
    "text": string,
    "retweeted": boolean,
    "retweet_count": integer,
    "place.country_code": string,
    "place.place_type": string,
    "place.full_name": string,
    "user.followers_count": integer,
    "user.lang": string,
    "place.name": string,
}
PLACE_FIELDS = ("place_type", "name", "full_name", "country_code", "country")

# Sentinel used when a retweet does not include the id of the original status.
UNKNOWN_STATUS_ID = -1


def follow_json_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stream raw text lines, with the file modification time as ``received_at`` and a null ``line_id``."""
    lines_df = create_stream_reader(spark).text(folder)
    return lines_df.select(
        F.lit(None).cast("bigint").alias("line_id"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.col("value").alias("payload"),
    )


def validate_posts(lines_df: DataFrame, fail_on_malformed: bool = False) -> DataFrame:
    """Add the flattened post fields to each line, and a ``reason`` if it fails strict validation.

    The reason is ``empty``, ``not_object``, ``notice`` or the first required field that is
    missing or of the wrong type. With ``fail_on_malformed``, invalid JSON fails the job.
    """
    document = F.col("_document")
    required_struct = F.struct(
        *(read(document, path).alias(path) for path, read in REQUIRED_FIELDS.items())
    )
    fields = {path: F.col("_found")[path] for path in REQUIRED_FIELDS}

    reason = F.when(null_to_empty("payload") == "", "empty")
    if fail_on_malformed:
        error_message = F.format_string("line %s is not valid JSON", "line_id")
        reason = reason.when(document.isNull(), F.raise_error(error_message))
    reason = reason.when(~strict_json.is_object(document), "not_object")
    for notice_type in ("delete", "limit"):
        reason = reason.when(strict_json.is_object(document, notice_type), "notice")
    for path, value in fields.items():
        reason = reason.when(value.isNull(), path)

    city, state = parse_city_and_state(
        fields["place.place_type"], fields["place.name"], fields["place.full_name"]
    )
    return with_column_computed_once(
        _with_parsed_payload(lines_df), "_found", required_struct
    ).select(
        *lines_df.columns,
        reason.alias("reason"),
        fields["id_str"].alias("id"),
        fields["text"].alias("text"),
        fields["retweet_count"].alias("retweet_count"),
        fields["user.followers_count"].alias("follower_count"),
        fields["user.lang"].alias("lang"),
        nonempty_tag_set(_extract_hashtags(document)["text"]).alias("hashtags"),
        fields["retweeted"].alias("retweet"),
        fields["place.country_code"].alias("country_code"),
        state.alias("state_code"),
        city.alias("city"),
    )


def parse_statuses(lines_df: DataFrame) -> DataFrame:
    """Add ``is_object``, ``is_status`` and the status columns, as a stream client would parse them.

    Parsing is lenient: any object with an integer ``id`` is a status, and fields of the wrong type
    become null. Retweets are identified by ``retweeted_status``, not by the ``retweeted`` flag.
    """
    document = F.col("_document")
    is_retweet = strict_json.is_present(document, "retweeted_status")
    original_id = F.coalesce(
        integer(document, "retweeted_status.id"), F.lit(UNKNOWN_STATUS_ID)
    )
    place = F.struct(
        *(string(document, f"place.{name}").alias(name) for name in PLACE_FIELDS)
    )
    return _with_parsed_payload(lines_df).select(
        *lines_df.columns,
        strict_json.is_object(document).alias("is_object"),
        strict_json.is_integer(document, "id").alias("is_status"),
        integer(document, "id").alias("status_id"),
        string(document, "text").alias("text"),
        integer(document, "retweet_count").alias("retweet_count"),
        F.when(is_retweet, original_id).alias("retweeted_status_id"),
        F.struct(
            integer(document, "user.followers_count").alias("followers_count"),
            string(document, "user.lang").alias("lang"),
        ).alias("author"),
        F.when(strict_json.is_object(document, "place"), place).alias("place"),
        F.struct(_extract_hashtags(document).alias("hashtags")).alias("entities"),
    )


def parse_archive_events(lines_df: DataFrame) -> DataFrame:
    """Return ``id``, ``line_id``, ``text`` and ``deleted`` for each status and deletion notice."""
    document = F.col("_document")
    text = string(document, "text")

    def build_event(post_id: Column, post_text: Column, is_deleted: bool) -> Column:
        deleted_flag = F.lit(is_deleted).alias("deleted")
        return F.struct(post_id.alias("id"), post_text.alias("text"), deleted_flag)

    events = F.array(
        build_event(F.when(text.isNotNull(), string(document, "id_str")), text, False),
        build_event(string(document, "delete.status.id_str"), F.lit(None), True),
    )
    return (
        _with_parsed_payload(lines_df)
        .select("line_id", F.inline(events))
        .filter("id is not null")
    )


def _with_parsed_payload(lines_df: DataFrame) -> DataFrame:
    return strict_json.with_parsed_json(lines_df, "_document", "payload")


def _extract_hashtags(document: Column) -> Column:
    tags = strict_json.get_array(document, "entities.hashtags")
    return F.transform(tags, lambda tag: F.struct(string(tag, "text").alias("text")))

"""Parse raw headline feeds (RSS 2.0, RSS 1.0 or Atom) into entries and news records."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from moodwire.operators.columns import with_struct_fields
from moodwire.sources import feed_xml

# Pickle the parser by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(feed_xml)

NEWS_FIELDS = ("company", "id", "title", "link", "description", "fetched_at")
ENTRY_ARROW_TYPE = pa.struct(
    {"title": pa.string(), "link": pa.string(), "description": pa.string()}
)
FEED_ARROW_TYPE = pa.struct(
    {"reason": pa.string(), "entries": pa.list_(ENTRY_ARROW_TYPE)}
)


def parse_feeds(fetches_df: DataFrame) -> DataFrame:
    """Add the parsed ``entries`` to each fetch, and a rejection ``reason`` if it is unreadable.

    ``body`` is retained only for unreadable fetches and is null otherwise.
    """
    parsed_df = with_struct_fields(fetches_df, _parse_feed_body(F.col("body")))
    return parsed_df.withColumn(
        "body", F.when(F.col("reason").isNotNull(), F.col("body"))
    )


def filter_unreadable_feeds(feeds_df: DataFrame) -> DataFrame:
    """Return the fetches that are not valid feeds, with their body and rejection reason."""
    return feeds_df.where(F.col("reason").isNotNull()).drop("entries")


def entries(feeds_df: DataFrame) -> DataFrame:
    """Explode parsed feeds into one row per entry, numbered from 0. Missing elements are null."""
    fetch_columns = ["feed_id", "company", "fetched_at"]
    exploded_df = feeds_df.select(
        *fetch_columns, F.posexplode("entries").alias("entry_no", "entry")
    )
    return exploded_df.select(*fetch_columns, "entry_no", "entry.*")


def extract_news_and_rejects(feeds_df: DataFrame) -> DataFrame:
    """Like :func:`extract_news_records`, plus a row with ``body`` and ``reason`` per unreadable fetch."""
    exploded_df = feeds_df.select(
        "*", F.posexplode_outer("entries").alias("entry_no", "entry")
    )
    return exploded_df.where(
        F.col("entry").isNotNull() | F.col("reason").isNotNull()
    ).select(
        *feeds_df.drop("entries").columns,
        F.concat_ws(":", "feed_id", "entry_no").alias("id"),
        "entry.title",
        "entry.link",
        F.coalesce("entry.description", "entry.title").alias("description"),
    )


def extract_news_records(feeds_df: DataFrame) -> DataFrame:
    """Return one news record per feed entry. A missing description falls back to the title.

    The id combines ``feed_id`` and the entry position, so it is unique and stable across runs.
    """
    return (
        extract_news_and_rejects(feeds_df)
        .where(F.col("reason").isNull())
        .select(*NEWS_FIELDS)
    )


def _parse_feed_body(body: Column) -> Column:
    parse_in_chunks = feed_xml.parse_in_portions

    @F.arrow_udf(from_arrow_type(FEED_ARROW_TYPE))
    def parse_bodies(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for bodies in batches:
            for feeds in parse_in_chunks(value.as_py() for value in bodies):
                yield pa.array(feeds, FEED_ARROW_TYPE)

    # Cast to binary so that invalid UTF-8 marks one feed as malformed instead of failing the task.
    return parse_bodies(body.cast("binary"))

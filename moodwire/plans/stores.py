"""Persisted tables maintained by incremental loads.

An increment is the input that arrived within a time range, and must be complete when it is loaded.
Each table tracks its loaded ranges, so increments may overlap, repeat or arrive out of order.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire.functions.text import null_to_empty
from moodwire.operators import posts
from moodwire.operators.emotion import (
    MEASURES,
    merge_summaries,
    aggregate_emotion,
    with_means,
)
from moodwire.operators.ranking import latest_per_key
from moodwire.operators.scoring import Lexicon
from moodwire.sources.payloads import parse_archive_events
from moodwire.sources.tables import Tables
from moodwire.storage.keyed_table import TableSpec, Transform
from moodwire.storage.outputs import QUARANTINE, overwrite_partition
from moodwire.storage.scratch import new_scratch_dir
from moodwire.storage.spans import LoadRange

BACKFILL_INCREMENTS = 2


@dataclass(frozen=True)
class Store:
    """Defines how a table is incrementally updated from its source.

    ``condense`` transforms an increment into table rows, and ``combine`` merges rows with the same
    key. Input rows that match the ``is_unfit`` predicate are quarantined instead of loaded.
    """

    table: TableSpec
    arrival: str
    condense: Callable[[DataFrame, Lexicon], DataFrame]
    combine: Transform
    is_unfit: Callable[[], Column] | None = None

    def load(
        self, df: DataFrame, lexicon: Lexicon, output: str, load_range: LoadRange
    ) -> None:
        """Upsert rows that arrived in ``load_range`` (epoch microseconds) and are not yet loaded."""
        table = self.table.open(df.sparkSession, output)
        for gap in table.missing(load_range):
            start, end = (F.timestamp_micros(F.lit(micros)) for micros in gap)
            increment = df.filter(
                (F.col(self.arrival) >= start) & (F.col(self.arrival) < end)
            )
            if self.is_unfit:
                invalid_df = increment.filter(self.is_unfit())
                overwrite_partition(invalid_df, output, QUARANTINE, "load", gap.start)
                increment = increment.filter(~self.is_unfit())
            table.merge(gap, self.condense(increment, lexicon), self.combine)

    def backfill(
        self,
        df: DataFrame,
        lexicon: Lexicon,
        output: str,
        increments: int = BACKFILL_INCREMENTS,
    ) -> DataFrame:
        """Load all rows in increments of equal duration and return the table."""
        micros = F.unix_micros(self.arrival)
        min_ts, max_ts = df.agg(F.min(micros), F.max(micros)).first()
        if min_ts is not None:
            boundaries = [
                min_ts + (max_ts + 1 - min_ts) * n // increments
                for n in range(increments + 1)
            ]
            for start, end in pairwise(boundaries):
                self.load(df, lexicon, output, LoadRange(start, end))
        return self.table.read(df.sparkSession, output)


def _aggregate_daily_emotion(statuses: DataFrame, lexicon: Lexicon) -> DataFrame:
    scored = lexicon.score(
        posts.select_post_texts(statuses, posts.created_day(), posts.country())
    )
    return with_means(aggregate_emotion(scored, ["created_day", "country"]))


def _merge_daily_emotion(days: DataFrame) -> DataFrame:
    keys = ["created_day", "country"]
    return with_means(merge_summaries(days.select(*keys, *MEASURES), keys))


DAILY_EMOTION = Store(
    TableSpec(
        "daily_emotion",
        """created_day date, country string, n_posts bigint, sentiment bigint, passion bigint,
        mean_sentiment double, mean_passion double""",
        ("created_day", "country"),
    ),
    arrival="received_at",
    condense=_aggregate_daily_emotion,
    combine=_merge_daily_emotion,
)


def _prepare_status_updates(statuses: DataFrame, lexicon: Lexicon) -> DataFrame:
    # Aggregate separately, because a distinct count would send the text through a second shuffle.
    delivery_stats = statuses.groupBy("status_id").agg(
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
        F.count_distinct("received_at").alias("n_deliveries"),
    )
    latest_df = statuses.groupBy("status_id").agg(
        *_latest_value_aggs("received_at", "author_id", "text", "retweet_count")
    )
    return _with_sentiment(latest_df.join(delivery_stats, "status_id"), lexicon, "text")


def _merge_statuses(records: DataFrame) -> DataFrame:
    return records.groupBy("status_id").agg(
        *_latest_value_aggs(
            "last_received_at", "author_id", "text", "retweet_count", "sentiment"
        ),
        F.min("first_received_at").alias("first_received_at"),
        F.max("last_received_at").alias("last_received_at"),
        F.sum("n_deliveries").alias("n_deliveries"),
    )


CURRENT_STATUSES = Store(
    TableSpec(
        "current_statuses",
        """status_id bigint, author_id bigint, text string, retweet_count bigint, sentiment bigint,
        first_received_at timestamp, last_received_at timestamp, n_deliveries bigint""",
        ("status_id",),
    ),
    arrival="received_at",
    condense=_prepare_status_updates,
    combine=_merge_statuses,
)


def _prepare_archive_updates(lines: DataFrame, lexicon: Lexicon) -> DataFrame:
    return _with_sentiment(
        _merge_archive_records(parse_archive_events(lines)), lexicon, "text"
    )


def _merge_archive_records(records: DataFrame) -> DataFrame:
    # A delete overrides every version and is kept as a textless tombstone to suppress late arrivals.
    return latest_per_key(records, ["id"], F.struct("deleted", "line_id"))


POST_ARCHIVE = Store(
    TableSpec(
        "post_archive",
        "id string, line_id bigint, text string, sentiment bigint, deleted boolean",
        ("id",),
    ),
    arrival="received_at",
    condense=_prepare_archive_updates,
    combine=_merge_archive_records,
)


def _prepare_story_updates(news: DataFrame, lexicon: Lexicon) -> DataFrame:
    seen_at = F.col("fetched_at")
    records = news.withColumns(
        {"first_seen_at": seen_at, "last_seen_at": seen_at, "n_fetches": F.lit(1)}
    )
    return _merge_stories(lexicon.score(records, "description"))


def _merge_stories(records: DataFrame) -> DataFrame:
    order_by = F.struct("last_seen_at", "news_id")
    return records.groupBy("company", "link").agg(
        *_latest_value_aggs(order_by, "title", "description", "sentiment", "news_id"),
        F.min("first_seen_at").alias("first_seen_at"),
        F.max("last_seen_at").alias("last_seen_at"),
        F.sum("n_fetches").alias("n_fetches"),
    )


CURRENT_STORIES = Store(
    TableSpec(
        "current_stories",
        """company string, link string, first_seen_at timestamp, last_seen_at timestamp,
        n_fetches bigint, title string, description string, sentiment bigint, news_id string""",
        ("company", "link"),
        cluster_by="first_seen_at",
    ),
    arrival="fetched_at",
    condense=_prepare_story_updates,
    combine=_merge_stories,
    is_unfit=lambda: null_to_empty("link") == "",
)


def _latest_value_aggs(order_by: Column | str, *columns: str) -> list[Column]:
    return [F.max_by(name, order_by).alias(name) for name in columns]


def _with_sentiment(df: DataFrame, lexicon: Lexicon, text_col: str) -> DataFrame:
    return lexicon.score(df, text_col).select(*df.columns, "sentiment")


def _run_backfill(
    store: Store, source: str, spark: SparkSession, data_dir: str
) -> DataFrame:
    tables = Tables(spark, data_dir)
    output = new_scratch_dir(spark, store.table.name)
    return store.backfill(tables[source], Lexicon.last_wins(tables["lexicon"]), output)


def daily_emotion_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load emotion aggregates per creation day and country, merging in late-arriving posts."""
    return _run_backfill(DAILY_EMOTION, "statuses", spark, data_dir)


def post_store_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert redelivered and updated statuses into one current, scored record per status."""
    return _run_backfill(CURRENT_STATUSES, "statuses", spark, data_dir)


def post_deletions_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scored posts from the raw stream, excluding any with an earlier or later delete event."""
    archive = _run_backfill(POST_ARCHIVE, "status_payloads", spark, data_dir)
    return archive.filter(~F.col("deleted")).drop("deleted")


def news_story_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert repeated and updated stories into one current, scored record per company and link."""
    return _run_backfill(CURRENT_STORIES, "news_items", spark, data_dir).drop("news_id")

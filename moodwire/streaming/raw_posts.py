"""End-to-end streaming job from raw JSON lines to clean posts, scores and a running total."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodwire.operators.posts import (
    EXCLUDED_LANG,
    flatten,
    is_clean,
    is_not_in_lang,
    post_id,
)
from moodwire.operators.scoring import Lexicon, has_hit
from moodwire.sources.payloads import parse_statuses
from moodwire.sources.tables import Tables
from moodwire.storage.keyed_table import TableSpec
from moodwire.storage.outputs import QUARANTINE, overwrite_table
from moodwire.storage.scratch import cached, new_scratch_dir
from moodwire.storage.spans import LoadRange
from moodwire.streaming.batches import (
    batch_start,
    write_batch_partition,
    start_batch_loads,
)
from moodwire.streaming.totals import update_batch_log

RAW_BATCH_LOG = TableSpec(
    "raw_batch_log",
    """batch_start timestamp, n_lines bigint, n_posts bigint, n_scored bigint,
    batch_sentiment bigint, running_total bigint""",
    ("batch_start",),
)


def start_raw_scoring(
    lines: DataFrame,
    lexicon: Lexicon,
    output: str,
    exclude_lang: str | None = EXCLUDED_LANG,
    live: bool = False,
) -> StreamingQuery:
    """Process raw lines into ``posts``, ``scored_posts``, an arrival batch log and ``total``.

    Each line is parsed once for all outputs, and lines that are not JSON objects are written to
    ``quarantine``. Posts are not deduplicated, so every delivery contributes its own score.
    ``total`` holds the latest entry of the batch log.
    """
    batch_log = RAW_BATCH_LOG.open(lines.sparkSession, output)
    is_post = F.col("is_status") & is_clean()
    is_malformed = ~F.col("is_object")
    counts = F.count("*").alias("n_lines"), F.count_if(is_post).alias("n_posts")
    score_columns = ["batch_start", post_id(), "text", "author.lang", "sentiment"]

    def load_batch(batch_df: DataFrame, load_range: LoadRange) -> None:
        with cached(batch_df):
            write_batch_partition(
                batch_df.filter(is_malformed).select(*lines.columns),
                output,
                QUARANTINE,
                load_range,
            )
            write_batch_partition(
                flatten(batch_df.filter(is_post)), output, "posts", load_range
            )
            write_batch_partition(
                batch_df.filter(has_hit()).select(*score_columns),
                output,
                "scored_posts",
                load_range,
            )
            updated_df = update_batch_log(batch_log, load_range, batch_df, *counts)
        if not updated_df.isEmpty():
            latest_df = updated_df.orderBy(F.desc("batch_start")).limit(1)
            overwrite_table(
                latest_df.select("batch_start", "running_total"), output, "total"
            )

    parsed_df = parse_statuses(lines).select("*", batch_start())
    parsed_df = parsed_df.withColumn("payload", F.when(is_malformed, F.col("payload")))
    scored_df = lexicon.score(
        parsed_df, F.when(is_post & is_not_in_lang(exclude_lang), F.col("text"))
    )
    return start_batch_loads(scored_df, load_batch, [batch_log], output, live)


def raw_stream_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw stream's line and post counts, sentiment and running total per arrival batch."""
    tables = Tables(spark, data_dir)
    output = new_scratch_dir(spark, "raw-scoring")
    lexicon = Lexicon.summed(tables["lexicon"])
    start_raw_scoring(
        tables.follow("status_payloads"), lexicon, output
    ).awaitTermination()
    return RAW_BATCH_LOG.read(spark, output)

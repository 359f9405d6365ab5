"""Streaming jobs that write one row per post."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodwire.models.naive_bayes import NaiveBayes
from moodwire.operators.joins import salted_join
from moodwire.operators.posts import (
    EXCLUDED_LANG,
    POST_SCHEMA,
    clean_posts,
    is_clean,
    post_id,
    select_post_texts,
)
from moodwire.operators.ranking import earliest
from moodwire.operators.scoring import (
    Lexicon,
    aggregate_matched_sentiment,
    score_matched,
)
from moodwire.sources.payloads import parse_statuses
from moodwire.sources.tables import Tables
from moodwire.storage.keyed_table import TableSpec
from moodwire.storage.scratch import cached, new_scratch_dir
from moodwire.storage.spans import LoadRange
from moodwire.streaming.batches import (
    batch_start,
    find_first_seen_rows,
    read_stream_output,
    start,
    start_append_stream,
    start_batch_loads,
)

# Posts with no lexicon match are kept with a null sentiment, as a later duplicate may still match.
BATCH_SCORES = TableSpec(
    "batch_scores",
    """batch_start timestamp, id string, text string, lang string, sentiment bigint,
    own_sentiment bigint, n_hits bigint""",
    ("batch_start", "id"),
    unique=False,
)
DISTINCT_POSTS = TableSpec(
    "distinct_posts",
    "status_id bigint, received_at timestamp, sentiment bigint, passion bigint",
    ("status_id",),
)


def start_clean_posts(
    statuses: DataFrame, output: str, live: bool = False
) -> StreamingQuery:
    """Append flattened clean posts to ``posts``."""
    writer = (
        clean_posts(statuses)
        .writeStream.format("parquet")
        .option("path", f"{output}/posts")
    )
    return start(writer, output, live)


def read_clean_posts(spark: SparkSession, output: str) -> DataFrame:
    """Read the committed rows of ``posts``."""
    return spark.read.schema(POST_SCHEMA).parquet(f"{output}/posts")


def start_printing_scores(
    statuses: DataFrame,
    lexicon: Lexicon,
    output: str,
    exclude_lang: str | None = EXCLUDED_LANG,
    live: bool = False,
    max_rows: int | None = None,
) -> StreamingQuery:
    """Print each micro-batch's matched post count and scores, limited to ``max_rows`` if set.

    Use this to monitor a stream without persisting its results.
    """

    def print_batch(batch_df: DataFrame, load_range: LoadRange) -> None:
        with cached(score_matched(batch_df, lexicon, ["id"])) as scored_df:
            print(f"Batch {load_range.start}: {scored_df.count()} scored posts")
            for post in (
                scored_df if max_rows is None else scored_df.limit(max_rows)
            ).toLocalIterator():
                print(post.id, post.lang, post.sentiment, repr(post.text), sep="\t")

    clean_df = clean_posts(statuses, exclude_lang).select("id", "lang", "text")
    return start_batch_loads(clean_df, print_batch, [], output, live)


def start_batch_scores(
    statuses: DataFrame,
    lexicon: Lexicon,
    output: str,
    exclude_lang: str | None = EXCLUDED_LANG,
    live: bool = False,
) -> StreamingQuery:
    """Maintain ``batch_scores``: matched sentiment per post id and ten-second arrival batch.

    If a later file contains more rows for an arrival batch, its scores are rewritten.
    """
    table = BATCH_SCORES.open(statuses.sparkSession, output)

    def add_total_sentiment(df: DataFrame) -> DataFrame:
        row_scores_df = df.drop("sentiment")
        totals_df = aggregate_matched_sentiment(
            row_scores_df.withColumnRenamed("own_sentiment", "sentiment"), table.keys
        )
        return salted_join(row_scores_df, totals_df, table.keys, "left")

    def load_batch(batch_df: DataFrame, load_range: LoadRange) -> None:
        scored_df = lexicon.score(batch_df).withColumnRenamed(
            "sentiment", "own_sentiment"
        )
        with cached(scored_df.drop("passion")) as row_scores_df:
            table.merge(
                load_range, add_total_sentiment(row_scores_df), add_total_sentiment
            )

    clean_df = statuses.filter(is_clean(exclude_lang))
    stream_df = clean_df.select(batch_start(), post_id(), "text", "author.lang")
    return start_batch_loads(stream_df, load_batch, [table], output, live)


def read_batch_scores(spark: SparkSession, output: str) -> DataFrame:
    """Read the posts in ``batch_scores`` whose id has a lexicon match in their arrival batch."""
    scores_df = BATCH_SCORES.read(spark, output)
    return scores_df.filter(F.col("sentiment").isNotNull()).drop(
        "own_sentiment", "n_hits"
    )


def start_distinct_posts(
    statuses: DataFrame, lexicon: Lexicon, output: str, live: bool = False
) -> StreamingQuery:
    """Maintain ``distinct_posts``: scored clean posts, deduplicated to their earliest delivery."""
    table = DISTINCT_POSTS.open(statuses.sparkSession, output)

    def load_batch(batch_df: DataFrame, load_range: LoadRange) -> None:
        with cached(lexicon.score(batch_df).drop("text", "n_hits")) as scored_df:
            first_seen_df = find_first_seen_rows(table, scored_df, "received_at").drop(
                "superseded"
            )
            table.merge(
                load_range,
                first_seen_df,
                lambda df: earliest(df, table.keys, "received_at"),
            )

    clean_df = statuses.filter(is_clean()).select("status_id", "received_at", "text")
    return start_batch_loads(clean_df, load_batch, [table], output, live)


def start_classified_posts(
    statuses: DataFrame, model: NaiveBayes, output: str, live: bool = False
) -> StreamingQuery:
    """Append each incoming post's predicted polarity to ``classified_posts``."""
    posts_df = select_post_texts(statuses, "status_id")
    return start_append_stream(
        posts_df, model.classify, output, "classified_posts", live
    )


def read_classified_posts(spark: SparkSession, output: str) -> DataFrame:
    """Read all batches of ``classified_posts``."""
    schema = "status_id bigint, predicted string, probability double"
    return read_stream_output(spark, output, "classified_posts", schema)


def stream_clean_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flattened original posts from the status stream that have a place."""
    output = new_scratch_dir(spark, "clean-posts")
    start_clean_posts(
        Tables(spark, data_dir).follow("statuses"), output
    ).awaitTermination()
    return read_clean_posts(spark, output)


def landed_clean_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flattened clean posts from raw JSON, parsing each line as a stream client would."""
    output = new_scratch_dir(spark, "landed-posts")
    statuses = parse_statuses(Tables(spark, data_dir).follow("status_payloads")).filter(
        "is_status"
    )
    start_clean_posts(statuses, output).awaitTermination()
    return read_clean_posts(spark, output)


def stream_scored_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scored posts for each ten-second arrival batch."""
    tables = Tables(spark, data_dir)
    output = new_scratch_dir(spark, "batch-scores")
    lexicon = Lexicon.summed(tables["lexicon"])
    start_batch_scores(tables.follow("statuses"), lexicon, output).awaitTermination()
    return read_batch_scores(spark, output)


def stream_distinct_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one scored row per status, regardless of duplicate or late deliveries."""
    tables = Tables(spark, data_dir)
    output = new_scratch_dir(spark, "distinct-posts")
    lexicon = Lexicon.last_wins(tables["lexicon"])
    start_distinct_posts(tables.follow("statuses"), lexicon, output).awaitTermination()
    return DISTINCT_POSTS.read(spark, output)


def stream_classified_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streamed posts classified by a saved naive Bayes model instead of the lexicon."""
    tables = Tables(spark, data_dir)
    output = new_scratch_dir(spark, "classified-posts")
    NaiveBayes.train(tables["labeled_posts"]).save(f"{output}/model")
    model = NaiveBayes.load(spark, f"{output}/model")
    start_classified_posts(tables.follow("statuses"), model, output).awaitTermination()
    return read_classified_posts(spark, output)

"""Batch ingestion and scoring of directories of raw files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodwire.operators.posts import POST_FIELDS
from moodwire.operators.scoring import Lexicon
from moodwire.sources.feeds import NEWS_FIELDS, extract_news_and_rejects, parse_feeds
from moodwire.sources.payloads import validate_posts
from moodwire.storage.outputs import write_validated_table

SCORE_COLUMNS = ("sentiment", "passion")


def backfill(
    lines: DataFrame | None, fetches: DataFrame | None, lexicon: Lexicon, output: str
) -> DataFrame:
    """Write raw post lines to ``posts`` and feeds to ``news``, scoring every record.

    One of the inputs may be ``None``. Lines are validated strictly; rejected rows are quarantined
    with all their input columns. Returns each record's ``source``, ``id``, ``company`` and scores.
    """
    if lines is None and fetches is None:
        raise ValueError("there is nothing to import without posts or feeds")
    result_dfs = []
    if lines is not None:
        scored = lexicon.score(
            validate_posts(lines), F.when(F.col("reason").isNull(), F.col("text"))
        )
        posts = write_validated_table(
            scored, output, "posts", [*POST_FIELDS, *SCORE_COLUMNS], lines.columns
        )
        result_dfs.append(
            posts.table.select(
                F.lit("post"), "id", F.lit(None).cast("string"), *SCORE_COLUMNS
            )
        )
    if fetches is not None:
        scored = lexicon.score(
            extract_news_and_rejects(parse_feeds(fetches)), "description"
        )
        news = write_validated_table(
            scored, output, "news", [*NEWS_FIELDS, *SCORE_COLUMNS], fetches.columns
        )
        result_dfs.append(
            news.table.select(F.lit("news"), "id", "company", *SCORE_COLUMNS)
        )
    return reduce(DataFrame.union, result_dfs).toDF(
        "source", "id", "company", *SCORE_COLUMNS
    )

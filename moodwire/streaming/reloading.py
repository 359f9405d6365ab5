"""Stream scoring with hot reloading of the lexicon.

Each ten-second arrival batch uses the latest valid lexicon uploaded at or before its start. The
lookup uses row timestamps, so backfills and replays produce the same scores as a live run.
"""

from __future__ import annotations

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodwire.functions.text import words
from moodwire.operators.columns import get_column_bounds, with_column_computed_once
from moodwire.operators.posts import is_clean
from moodwire.operators.scoring import Lexicon
from moodwire.sources.tables import SCHEMAS, Tables, read_table, create_local_dataframe
from moodwire.sources.word_lists import parse_valid_entries, is_valid_file
from moodwire.storage.scratch import new_scratch_dir
from moodwire.streaming.batches import (
    batch_start,
    read_stream_output,
    start_append_stream,
)

log = logging.getLogger(__name__)


class LexiconReloader:
    """Reloads lexicons from ``lexicon_uploads`` and ``lexicon_files``, which may not exist yet.

    If uploads share a timestamp, the highest id takes precedence. An upload is skipped if its file
    is missing, empty or has a malformed line. Each file is validated only once.
    """

    def __init__(self, initial: DataFrame, files: str, uploads: str):
        self._spark = initial.sparkSession
        self._initial = initial
        self._paths = {"lexicon_files": files, "lexicon_uploads": uploads}
        self._is_valid: dict[str, bool] = {}
        self._loaded: set[str] = set()
        self._lexicon = Lexicon.last_wins(initial)

    def score(self, posts_df: DataFrame) -> DataFrame:
        """Score posts with the lexicon in effect at their ``batch_start``.

        The added ``word_list`` column holds its file name, or null for the initial lexicon.
        """
        versions = self._changes_during(posts_df)
        upload_times = F.lit([micros for micros, _ in versions]).cast("array<bigint>")
        file_names = F.lit([name for _, name in versions]).cast("array<string>")
        n_prior_uploads = F.size(
            F.filter(upload_times, lambda time: time <= F.unix_micros("batch_start"))
        )
        versioned_df = with_column_computed_once(
            posts_df, "word_list", F.get(file_names, n_prior_uploads - 1)
        )
        # All lexicon versions share one lookup table, with each word prefixed by its file name.
        prefixed_words = F.transform(
            words("text"), lambda word: F.concat_ws("\t", "word_list", word)
        )
        return self._lexicon_of({name for _, name in versions}).score_words(
            versioned_df, prefixed_words
        )

    def _changes_during(self, posts_df: DataFrame) -> list[tuple[int, str]]:
        """Return the time and file name of each valid upload in effect over the posts' time range."""
        min_time, max_time = get_column_bounds(posts_df, "batch_start")
        uploads_df = self._read("lexicon_uploads").filter(
            F.col("uploaded_at") <= max_time
        )
        unvalidated_df = self._read("lexicon_files").filter(
            ~F.col("file_name").isin(*self._is_valid)
        )
        is_valid = is_valid_file() & (F.col("file_text") != "")
        self._is_valid.update(unvalidated_df.select("file_name", is_valid).collect())

        valid_df = uploads_df.filter(
            F.col("file_name").isin(*filter(self._is_valid.get, self._is_valid))
        )
        upload = F.struct(F.unix_micros("uploaded_at"), "upload_id", "file_name")
        # Group all uploads up to the earliest batch start together, as only the latest one applies.
        latest_df = valid_df.groupBy(F.greatest("uploaded_at", min_time)).agg(
            F.max(upload).alias("upload")
        )
        return [
            (micros, name)
            for micros, _, name in sorted(latest_df.select("upload.*").collect())
        ]

    def _lexicon_of(self, file_names: set[str]) -> Lexicon:
        if not file_names <= self._loaded:
            log.info("loading the word lists %s", sorted(file_names))
            files_df = self._read("lexicon_files").filter(
                F.col("file_name").isin(*file_names)
            )
            prefixed_word = F.concat_ws("\t", "file_name", "word").alias("word")
            entries_df = parse_valid_entries(files_df).select(
                "line_no", prefixed_word, "score"
            )
            self._lexicon = Lexicon.last_wins(self._initial.unionByName(entries_df))
            self._loaded = file_names
        return self._lexicon

    def _read(self, table: str) -> DataFrame:
        try:
            return read_table(self._spark, table, self._paths[table])
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return create_local_dataframe(self._spark, [], SCHEMAS[table])


def start_reloaded_scores(
    statuses: DataFrame,
    entries: DataFrame,
    files: str,
    uploads: str,
    output: str,
    live: bool = False,
) -> StreamingQuery:
    """Append clean posts' scores to ``reloaded_scores``, checking for new lexicons every batch.

    ``word_list`` is the lexicon file used to score the post, or null for the initial ``entries``.
    """
    reloader = LexiconReloader(entries, files, uploads)

    def score_batch(batch_df: DataFrame) -> DataFrame:
        return reloader.score(batch_df).drop("batch_start", "text", "n_hits")

    clean_df = statuses.filter(is_clean()).select(
        "status_id", "received_at", batch_start(), "text"
    )
    return start_append_stream(clean_df, score_batch, output, "reloaded_scores", live)


def read_reloaded_scores(spark: SparkSession, output: str) -> DataFrame:
    """Read all batches of ``reloaded_scores``."""
    schema = """status_id bigint, received_at timestamp, word_list string, sentiment bigint,
        passion bigint"""
    return read_stream_output(spark, output, "reloaded_scores", schema)


def stream_lexicon_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each clean post, scored with the latest valid lexicon as of its arrival batch."""
    tables = Tables(spark, data_dir)
    output = new_scratch_dir(spark, "reloaded-scores")
    paths = tables.path("lexicon_files"), tables.path("lexicon_uploads")
    statuses = tables.follow("statuses")
    start_reloaded_scores(
        statuses, tables["lexicon"], *paths, output
    ).awaitTermination()
    return read_reloaded_scores(spark, output)

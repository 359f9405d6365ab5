"""Parse text word lists: one ``word<TAB>score`` per line, with no header, quoting or trimming.

A single malformed line rejects the whole file, since a partial list would silently shift
every score.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire.sources.tables import read_table

LINE_END_PATTERN = r"\r\n|\r|\n"
SCORE_PATTERN = r"\A[+-]?[0-9]+\z"
MAX_REPORTED_BAD_LINES = 20


class MalformedWordListError(ValueError):
    """Raised when a word list has lines without an integer score."""


def is_valid_file() -> Column:
    """Return a predicate that is true if ``file_text`` is empty or contains only valid lines."""
    return F.forall(_split_lines(), lambda line: _parse_score(line).isNotNull())


def filter_valid_files(files_df: DataFrame) -> DataFrame:
    """Return the rows of ``files_df`` that satisfy :func:`is_valid_file`."""
    return files_df.filter(is_valid_file())


def parse_valid_entries(files_df: DataFrame) -> DataFrame:
    """Parse each line of the valid files into ``file_name``, 1-based ``line_no``, ``word`` and ``score``."""
    return _explode_numbered_lines(filter_valid_files(files_df)).select(
        "file_name",
        "line_no",
        F.substring_index("line", "\t", 1).alias("word"),
        _parse_score(F.col("line")).alias("score"),
    )


def find_malformed_lines(files_df: DataFrame) -> DataFrame:
    """Return ``file_name``, ``line_no`` and ``line`` for every malformed line."""
    return _explode_numbered_lines(files_df).filter(
        _parse_score(F.col("line")).isNull()
    )


def read_text_list(spark: SparkSession, path: str) -> DataFrame:
    """Read a word list from one text file. Raises :class:`MalformedWordListError` on a bad line."""
    text_df = spark.read.text(path, wholetext=True)
    if len(text_df.inputFiles()) > 1:
        raise MalformedWordListError(
            f"{path} names several files, so its lines have no order"
        )
    files_df = text_df.select("_metadata.file_name", F.col("value").alias("file_text"))
    bad_lines = (
        find_malformed_lines(files_df)
        .select("line_no")
        .orderBy("line_no")
        .take(MAX_REPORTED_BAD_LINES)
    )
    if bad_lines:
        raise MalformedWordListError(
            f"{path} has bad lines: {[row.line_no for row in bad_lines]}"
        )
    return parse_valid_entries(files_df).drop("file_name")


def read_word_list(spark: SparkSession, path: str) -> DataFrame:
    """Read a word list from a ``.txt`` or ``.tsv`` file, or from Parquet for any other path."""
    if path.endswith((".txt", ".tsv")):
        return read_text_list(spark, path)
    return read_table(spark, "lexicon", path)


def _split_lines() -> Column:
    text = F.col("file_text")
    lines = F.split(
        F.regexp_replace(text, rf"(?:{LINE_END_PATTERN})\z", ""), LINE_END_PATTERN
    )
    return F.when(text != "", lines).otherwise(F.array())


def _parse_score(line: Column) -> Column:
    raw_score = F.get(F.split(line, "\t"), 1)
    return F.when(raw_score.rlike(SCORE_PATTERN), raw_score.try_cast("int"))


def _explode_numbered_lines(files_df: DataFrame) -> DataFrame:
    lines_df = files_df.select(
        "file_name", F.posexplode(_split_lines()).alias("line_no", "line")
    )
    return lines_df.withColumn("line_no", F.col("line_no").cast("bigint") + 1)

"""Command-line options and the resolvers that convert their values into job arguments."""

from __future__ import annotations

import argparse
from collections.abc import Callable
from datetime import date, datetime, timezone
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from moodwire.functions.times import epoch_micros
from moodwire.operators.mentions import WatchList
from moodwire.operators.posts import EXCLUDED_LANG
from moodwire.operators.scoring import Lexicon
from moodwire.sources.tables import read_table_stream, read_table
from moodwire.sources.word_lists import read_word_list
from moodwire.storage.spans import LoadRange


class InvalidOptionError(ValueError):
    """Raised when an option's value would make the job silently produce incorrect results."""


class Option:
    """A flag with its ``argparse`` settings. It is required unless it has a default."""

    def __init__(
        self,
        flag: str,
        description: str,
        resolve: Callable[[SparkSession, Any], Any] = lambda _spark, value: value,
        **settings: Any,
    ):
        self.flag, self.resolve = flag, resolve
        self._settings = {
            "help": description,
            "required": "default" not in settings,
            **settings,
        }
        if "action" not in settings:
            self._settings.setdefault("metavar", "PATH")

    def add_to(self, parser: argparse.ArgumentParser, parameter: str) -> None:
        """Add the flag to ``parser``, storing its value under the job's parameter name."""
        parser.add_argument(self.flag, dest=parameter, **self._settings)


def table(name: str, flag: str = "--input") -> Option:
    """Create an option that reads a standard table as a batch DataFrame."""
    return Option(
        flag,
        f"the {name} table",
        lambda spark, path: _read_validated_table(spark, name, path),
    )


def stream_option(name: str, flag: str = "--input") -> Option:
    """Create an option that reads a standard table as a file stream."""
    description = f"the folder in which files of the {name} table land"
    return Option(
        flag, description, lambda spark, path: read_table_stream(spark, name, path)
    )


def optional_folder_option(
    flag: str, contents: str, reader: Callable[[SparkSession, str], DataFrame]
) -> Option:
    """Create an option that reads a directory of raw files, or resolves to None if omitted."""
    return Option(
        flag,
        f"a folder of {contents}",
        lambda spark, path: path and reader(spark, path),
        default=None,
    )


def word_list(transform: Callable[[DataFrame], Any]) -> Option:
    """Create an option that reads the word list and applies ``transform`` to its entries."""
    description = "a .txt or .tsv file of word<TAB>score lines, or the lexicon table"
    return Option(
        "--word-list", description, lambda spark, p: transform(read_word_list(spark, p))
    )


def _read_validated_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    # With an explicit schema, files from the wrong table would silently be read as null rows.
    df = read_table(spark, name, path)
    if df.inputFiles() and (
        missing_cols := set(df.columns) - set(spark.read.parquet(path).columns)
    ):
        raise InvalidOptionError(
            f"{path} is no {name} table: it lacks {', '.join(sorted(missing_cols))}"
        )
    return df


def _parse_past_span(_spark: SparkSession, ends: list[datetime]) -> LoadRange:
    # A range is permanently marked as loaded, so rows that arrive in it later would be lost.
    load_range = LoadRange(*map(epoch_micros, ends))
    if (
        not load_range.start
        < load_range.end
        <= epoch_micros(datetime.now(timezone.utc))
    ):
        raise InvalidOptionError(
            "--arrived needs a START before its END, and an END that has passed"
        )
    return load_range


LEXICON_ENTRIES = word_list(lambda entries: entries)
SUMMED_LEXICON = word_list(Lexicon.summed)
LAST_WINS_LEXICON = word_list(Lexicon.last_wins)
WATCH_LIST = Option(
    "--companies",
    "the companies table",
    lambda spark, path: WatchList(_read_validated_table(spark, "companies", path)),
)
OUTPUT = Option(
    "--output", "the job's own folder, in which it writes one subfolder per table"
)
COMPANY = Option(
    "--company", "work on this ticker only", default=None, metavar="TICKER"
)
DAY = Option(
    "--day",
    "redo this UTC day only",
    type=date.fromisoformat,
    default=None,
    metavar="YYYY-MM-DD",
)
EXCLUDE_LANG = Option(
    "--exclude-lang",
    "leave out authors with exactly this language, or 'none' (default: %(default)s)",
    type=lambda lang: None if lang == "none" else lang,
    default=EXCLUDED_LANG,
    metavar="LANG",
)
LIVE = Option(
    "--live",
    "keep running, with a batch every ten seconds, instead of stopping once caught up",
    action="store_true",
    default=False,
)
ARRIVED = Option(
    "--arrived",
    "load the rows that arrived from START up to END, as ISO times (UTC unless said otherwise)",
    _parse_past_span,
    type=datetime.fromisoformat,
    nargs=2,
    metavar=("START", "END"),
)

"""CLI command registry. Each command binds a job's parameters to command-line options."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from moodwire import catalog
from moodwire.cli.options import (
    ARRIVED,
    COMPANY,
    DAY,
    LEXICON_ENTRIES,
    SUMMED_LEXICON,
    EXCLUDE_LANG,
    LAST_WINS_LEXICON,
    LIVE,
    OUTPUT,
    WATCH_LIST,
    Option,
    optional_folder_option,
    stream_option,
    table,
)
from moodwire.models import naive_bayes, word_scores
from moodwire.plans import (
    articles,
    company_posts,
    estimates,
    exchange,
    feeds,
    news_scores,
    post_scores,
    raw_backfill,
    stores,
    word_lists,
)
from moodwire.sources.payloads import follow_json_lines
from moodwire.sources.raw_files import read_feed_files, read_post_files
from moodwire.sources.tables import Tables
from moodwire.sources.word_lists import read_text_list
from moodwire.storage.outputs import overwrite_table
from moodwire.streaming import companies, posts, raw_posts, reloading, totals, windows


class Command:
    """A job and its options. The ``--output`` option is added to every command."""

    def __init__(self, job: Callable[..., object], **options: Option):
        self.job = job
        self.options = {**options, "output": OUTPUT}


def write_report(name: str, tables: Tables, output: str) -> None:
    """Run a built-in query on the standard tables and write the result under the query's name."""
    overwrite_table(catalog.queries()[name](tables.spark, tables.folder), output, name)


def write_word_list(entries: DataFrame, output: str) -> None:
    """Write a word list file's entries to ``lexicon``, failing if any line is malformed."""
    overwrite_table(entries, output, "lexicon")


def write_snapshot(name: str, output: str) -> None:
    """Copy the current rows of a stored table to ``<table>_snapshot``, as plain Parquet."""
    snapshot_df = catalog.stored_tables()[name].read(SparkSession.active(), output)
    overwrite_table(snapshot_df, output, f"{name}_snapshot")


def print_obsolete_files(name: str, output: str) -> None:
    """List the files that a stored table no longer needs."""
    for path in (
        catalog.stored_tables()[name]
        .open(SparkSession.active(), output)
        .obsolete_files()
    ):
        print(path)


def _search_date_option(flag: str, default: date) -> Option:
    return Option(
        flag,
        "default: %(default)s",
        type=date.fromisoformat,
        default=default,
        metavar="YYYY-MM-DD",
    )


def _load_command(store: stores.Store, source_table: str) -> Command:
    return Command(
        store.load, rows=table(source_table), lexicon=LAST_WINS_LEXICON, span=ARRIVED
    )


def _status_stream_command(job: Callable[..., object], **options: Option) -> Command:
    return Command(job, statuses=stream_option("statuses"), **options, live=LIVE)


_STORED_TABLE_OPTION = Option(
    "--table",
    "one of %(choices)s",
    choices=sorted(catalog.stored_tables()),
    metavar="NAME",
)
_JSON_LINES_OPTION = Option(
    "--input", "the folder in which files of JSON lines land", follow_json_lines
)
_MATCHING_OPTIONS = {"lexicon": SUMMED_LEXICON, "exclude_lang": EXCLUDE_LANG}

COMMANDS = {
    "news-sentiment": Command(
        feeds.write_news_sentiment,
        fetches=table("feed_fetches"),
        lexicon=SUMMED_LEXICON,
        company=COMPANY,
    ),
    "score-posts": Command(
        post_scores.write_matched_posts, statuses=table("statuses"), **_MATCHING_OPTIONS
    ),
    "score-news": Command(
        news_scores.write_matched_news, news=table("news_items"), lexicon=SUMMED_LEXICON
    ),
    "score-all-posts": Command(
        post_scores.write_all_posts,
        statuses=table("statuses"),
        lexicon=LAST_WINS_LEXICON,
    ),
    "score-all-news": Command(
        news_scores.write_all_news, news=table("news_items"), lexicon=LAST_WINS_LEXICON
    ),
    "company-emotion": Command(
        company_posts.write_company_emotion,
        statuses=table("statuses"),
        companies=table("companies", "--companies"),
        lexicon=LAST_WINS_LEXICON,
        company=COMPANY,
    ),
    "company-days": Command(
        company_posts.write_company_days,
        statuses=table("statuses"),
        news=table("news_items", "--news"),
        watched=WATCH_LIST,
        lexicon=LAST_WINS_LEXICON,
        day=DAY,
    ),
    "company-audiences": Command(
        estimates.write_daily_audiences,
        statuses=table("statuses"),
        watched=WATCH_LIST,
        day=DAY,
    ),
    "search-articles": Command(
        articles.write_search,
        responses=table("search_responses"),
        term=Option(
            "--term",
            "default: %(default)s",
            default=articles.DEFAULT_TERM,
            metavar="TEXT",
        ),
        first_day=_search_date_option("--first-day", articles.DEFAULT_FIRST_DAY),
        last_day=_search_date_option("--last-day", articles.DEFAULT_LAST_DAY),
    ),
    "import-raw": Command(
        raw_backfill.backfill,
        lines=optional_folder_option(
            "--posts", "files of post JSON lines", read_post_files
        ),
        fetches=optional_folder_option(
            "--feeds", "files named <company>/<feed id>.xml", read_feed_files
        ),
        lexicon=LAST_WINS_LEXICON,
    ),
    "import-feeds": Command(feeds.write_news, fetches=table("feed_fetches")),
    "import-articles": Command(
        articles.write_articles, responses=table("search_responses")
    ),
    "import-archive": Command(
        exchange.import_post_archive,
        lines=table("status_payloads"),
        fail_on_malformed=Option(
            "--fail-on-malformed",
            "stop at a line that is not JSON instead of quarantining it",
            action="store_true",
            default=False,
        ),
    ),
    "import-messages": Command(
        exchange.import_post_messages, messages=table("post_messages")
    ),
    "import-news": Command(
        exchange.import_news,
        lines=Option("--input", "files of JSON lines", exchange.read_json_lines),
    ),
    "import-word-list": Command(
        write_word_list,
        entries=Option("--input", "a file of word<TAB>score lines", read_text_list),
    ),
    "import-word-lists": Command(
        word_lists.write_word_lists, files=table("lexicon_files")
    ),
    "export-messages": Command(
        exchange.export_post_messages, statuses=table("statuses")
    ),
    "export-news": Command(exchange.export_news, news=table("news_items")),
    "load-daily-emotion": _load_command(stores.DAILY_EMOTION, "statuses"),
    "load-statuses": _load_command(stores.CURRENT_STATUSES, "statuses"),
    "load-archive": _load_command(stores.POST_ARCHIVE, "status_payloads"),
    "load-stories": _load_command(stores.CURRENT_STORIES, "news_items"),
    "stream-total": _status_stream_command(totals.start_total, **_MATCHING_OPTIONS),
    "stream-batch-log": _status_stream_command(
        totals.start_batch_log, **_MATCHING_OPTIONS
    ),
    "stream-scores": _status_stream_command(
        posts.start_batch_scores, **_MATCHING_OPTIONS
    ),
    "stream-print": _status_stream_command(
        posts.start_printing_scores,
        **_MATCHING_OPTIONS,
        max_rows=Option(
            "--max-rows", "per batch, not all", type=int, default=None, metavar="N"
        ),
    ),
    "stream-clean": _status_stream_command(posts.start_clean_posts),
    "stream-distinct": _status_stream_command(
        posts.start_distinct_posts, lexicon=LAST_WINS_LEXICON
    ),
    "stream-hourly": _status_stream_command(
        windows.start_hourly_emotion, lexicon=LAST_WINS_LEXICON
    ),
    "stream-hashtags": _status_stream_command(
        windows.start_hashtag_windows, lexicon=LAST_WINS_LEXICON
    ),
    "stream-sessions": _status_stream_command(
        windows.start_author_sessions, lexicon=LAST_WINS_LEXICON
    ),
    "stream-alerts": _status_stream_command(
        companies.start_alerts, watched=WATCH_LIST, lexicon=LAST_WINS_LEXICON
    ),
    "stream-latest-news": _status_stream_command(
        companies.start_tied_posts,
        news=stream_option("news_items", "--news"),
        watched=WATCH_LIST,
        lexicon=LAST_WINS_LEXICON,
    ),
    "stream-classify": _status_stream_command(
        posts.start_classified_posts,
        model=Option(
            "--model", "the output of train-classifier", naive_bayes.NaiveBayes.load
        ),
    ),
    "stream-reloading": _status_stream_command(
        reloading.start_reloaded_scores,
        entries=LEXICON_ENTRIES,
        files=Option(
            "--files", "the lexicon_files table, which may grow or not exist yet"
        ),
        uploads=Option(
            "--uploads", "the lexicon_uploads table, which may grow or not exist yet"
        ),
    ),
    "stream-payloads": Command(
        totals.start_daily_totals,
        lines=stream_option("status_payloads"),
        **_MATCHING_OPTIONS,
        live=LIVE,
    ),
    "stream-json-lines": Command(
        totals.start_daily_totals,
        lines=_JSON_LINES_OPTION,
        **_MATCHING_OPTIONS,
        live=LIVE,
    ),
    "stream-raw": Command(
        raw_posts.start_raw_scoring,
        lines=_JSON_LINES_OPTION,
        **_MATCHING_OPTIONS,
        live=LIVE,
    ),
    "stream-messages": Command(
        totals.start_state_emotion,
        messages=stream_option("post_messages"),
        lexicon=LAST_WINS_LEXICON,
        live=LIVE,
    ),
    "stream-feeds": Command(
        companies.start_story_days,
        fetches=stream_option("feed_fetches"),
        lexicon=SUMMED_LEXICON,
        live=LIVE,
    ),
    "train-classifier": Command(
        naive_bayes.write_model, labeled=table("labeled_posts")
    ),
    "learn-word-list": Command(
        word_scores.write_learned_list,
        labeled=table("labeled_posts"),
        entries=LEXICON_ENTRIES,
    ),
    "report": Command(
        write_report,
        name=Option(
            "--name",
            "one of %(choices)s",
            choices=sorted(catalog.queries()),
            metavar="NAME",
        ),
        tables=Option(
            "--tables", "the folder that holds each table as <name>.parquet", Tables
        ),
    ),
    "snapshot": Command(write_snapshot, name=_STORED_TABLE_OPTION),
    "obsolete-files": Command(print_obsolete_files, name=_STORED_TABLE_OPTION),
}

"""Pure Python reference implementations for results that cannot be expressed in SQL."""

from __future__ import annotations

import re
from datetime import timezone
from xml.etree import ElementTree

from tests.compare import run_duckdb_query

ENTRY_PATHS = {"rss": "{*}channel/{*}item", "RDF": "{*}item", "feed": "{*}entry"}


def words(text: str | None) -> list[str]:
    """Tokenize text into lowercase words."""
    return re.findall("[a-z0-9_]+", (text or "").lower())


def make_score_lookup(data_dir: str):
    """Build a function that returns the scores of all lexicon entries matching a text's words."""
    scores = dict(
        run_duckdb_query(
            "SELECT word, list(score) FROM lexicon GROUP BY word", data_dir
        )
    )
    return lambda text: [
        score for word in words(text) for score in scores.get(word, [])
    ]


def parse_feed_entries(body: str | None) -> list[tuple] | None:
    """Return each entry's title, link and description, or None if the body is not a valid feed."""
    try:
        root = ElementTree.fromstring(body or "")
    except ElementTree.ParseError:
        return None
    feed_type = root.tag.split("}")[-1]
    if feed_type not in ENTRY_PATHS:
        return None
    entries = []
    for entry in root.iterfind(ENTRY_PATHS[feed_type]):
        link = entry.findtext("{*}link")
        description = entry.findtext("{*}description")
        if feed_type == "feed":
            links = [
                e
                for e in entry.iterfind("{*}link")
                if e.get("rel") in (None, "alternate")
            ]
            link = links[0].get("href") if links else None
            description = entry.findtext("{*}summary")
        entries.append((entry.findtext("{*}title"), link, description))
    return entries


def read_feed_fetches(data_dir: str) -> list[tuple]:
    """Return the feed ID, company, fetch time and parsed entries of each fetch."""
    rows = run_duckdb_query(
        "SELECT feed_id, company, fetched_at, body FROM feed_fetches", data_dir
    )
    return [(*metadata, parse_feed_entries(body)) for *metadata, body in rows]


def news(data_dir: str) -> list[tuple]:
    """Return the company, ID, title, link, description and fetch time of each feed entry."""
    return [
        (
            company,
            f"{feed_id}:{i}",
            title,
            link,
            title if text is None else text,
            fetched_at,
        )
        for feed_id, company, fetched_at, entries in read_feed_fetches(data_dir)
        for i, (title, link, text) in enumerate(entries or [])
    ]


def story_days(data_dir: str) -> list[tuple]:
    """Return the new story count, scored story count and total sentiment per company and day."""
    lookup_scores = make_score_lookup(data_dir)
    first_seen = {}
    daily_scores = {}
    for company, *_, text, fetched_at in sorted(
        news(data_dir), key=lambda record: record[-1]
    ):
        if text is not None:
            first_seen.setdefault(
                (company, text), fetched_at.astimezone(timezone.utc).date()
            )
    for (company, text), day in first_seen.items():
        daily_scores.setdefault((company, day), []).append(lookup_scores(text))
    return [
        (
            *key,
            len(story_scores),
            sum(map(bool, story_scores)),
            sum(map(sum, story_scores)),
        )
        for key, story_scores in daily_scores.items()
    ]

"""Tokenization and text helpers for sentiment scoring."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# In Java regexes \w is ASCII-only, so accented characters and apostrophes split words.
ASCII_WORD = r"\w+"
UNICODE_WORD = r"[\p{L}\p{M}\p{Nd}_]+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def words(text: Column | str, pattern: str = ASCII_WORD) -> Column:
    """Tokenize into lowercase words, keeping order and duplicates. Null yields an empty array."""
    return F.regexp_extract_all(F.lower(null_to_empty(text)), F.lit(pattern), 0)


def is_word(text: Column) -> Column:
    """Check whether the text is a token that :func:`words` can produce with its default pattern."""
    return text.rlike(r"\A[a-z0-9_]+\z")


def is_nonblank(text: Column) -> Column:
    """Check whether the text contains anything other than spaces and control characters."""
    return text.rlike(r"[^\x00-\x20]")


def fingerprint(*columns: Column | str) -> Column:
    """Return a 32-byte SHA-256 digest to use in place of long text in shuffles and stored keys."""
    return F.unhex(F.sha2(F.to_json(F.array(*columns)), 256))

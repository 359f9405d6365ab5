"""Hashtag set expressions. Tags are case-sensitive: ``Rally`` and ``rally`` are distinct."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def tag_set(tags: Column) -> Column:
    """Return the distinct non-null tags sorted by code point, or an empty array for null input."""
    null_string = F.lit(None).cast("string")
    return F.sort_array(
        F.array_except(F.coalesce(tags, F.array()), F.array(null_string))
    )


def nonempty_tag_set(tags: Column) -> Column:
    """Return :func:`tag_set` with the empty string removed."""
    return F.array_remove(tag_set(tags), "")

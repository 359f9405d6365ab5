"""Parse the city and state from a place's display name."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from moodwire.functions.text import null_to_empty

# Display names are comma-separated, with optional ASCII whitespace around each comma.
SEPARATOR = r"\s*,\s*"
TRAILING_SEPARATORS = r"\s*,[\s,]*\z"


def parse_city_and_state(
    place_type: Column, name: Column, full_name: Column
) -> tuple[Column, Column]:
    """Return ``(city, state)`` for a city with full name ``"<name>, <state>"``, else ``('', '')``.

    Trailing commas are ignored and the state is not validated. Null fields are treated as empty.
    """
    parts = F.split(F.regexp_replace(full_name, TRAILING_SEPARATORS, ""), SEPARATOR)
    is_city = (
        (place_type == "city")
        & (F.size(parts) == 2)
        & (F.get(parts, 0) == null_to_empty(name))
    )
    return null_to_empty(F.when(is_city, name)), null_to_empty(
        F.when(is_city, F.get(parts, 1))
    )


def has_location(country_col: str = "country_code") -> Column:
    """Check that the country, ``state_code`` and ``city`` columns are all non-empty."""
    return (
        (F.col(country_col) != "") & (F.col("state_code") != "") & (F.col("city") != "")
    )

"""JSON accessors without type coercion: ``"7"`` is not an integer and ``7`` is not a string.

``from_json`` coerces values to the requested type, which hides schema drift in the source.
These expressions parse to ``VARIANT`` instead and return null on a type mismatch.
Paths are dot-separated field names; the empty path refers to the root value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodwire.operators.columns import with_column_computed_once
from moodwire.settings import ALLOW_DUPLICATE_JSON_KEYS


def with_parsed_json(df: DataFrame, output_col: str, json_col: str) -> DataFrame:
    """Parse ``json_col`` into ``output_col``, which is null unless it is exactly one JSON value.

    For duplicate keys, the last value wins. Spark stops parsing after the first value, so
    ``{} junk`` would be accepted. To reject trailing content, the text is wrapped in an array with
    its own hash as a sentinel, which is only read as the second element if nothing is left over.
    """
    ALLOW_DUPLICATE_JSON_KEYS.apply_to(df.sparkSession)
    sentinel = F.xxhash64(json_col)
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), json_col, F.lit(","), sentinel.cast("string"), F.lit("]"))
    )
    validated = F.filter(
        F.array(wrapped), lambda v: F.try_variant_get(v, "$[1]", "bigint") == sentinel
    )
    return with_column_computed_once(
        df, output_col, F.try_variant_get(F.get(validated, 0), "$[0]", "variant")
    )


def string(value: Column, path: str = "") -> Column:
    """Return the JSON string at ``path``."""
    return _get_if_type("STRING", value, path)


def integer(value: Column, path: str = "") -> Column:
    """Return the JSON integer at ``path`` if it fits in 64 bits."""
    return _get_if_type("BIGINT", value, path)


def boolean(value: Column, path: str = "") -> Column:
    """Return the JSON boolean at ``path``."""
    return _get_if_type("BOOLEAN", value, path)


def get_array(value: Column, path: str = "") -> Column:
    """Return the JSON array at ``path`` as an array of variants."""
    return _get(value, path, "array<variant>")


def strings(value: Column, path: str = "") -> Column:
    """Return the JSON array at ``path`` if all of its elements are strings."""
    all_strings = F.forall(
        get_array(value, path), lambda item: string(item).isNotNull()
    )
    return F.when(all_strings, _get(value, path, "array<string>"))


def is_object(value: Column, path: str = "") -> Column:
    """Check whether the value at ``path`` is a JSON object, including an empty one."""
    return _get(value, path, "struct<>").isNotNull()


def is_integer(value: Column, path: str = "") -> Column:
    """Check whether the value at ``path`` is a JSON integer, even one that overflows 64 bits."""
    return _type_name(value, path).rlike(r"\A(BIGINT|DECIMAL\((19|[23]\d),0\))")


def is_present(value: Column, path: str = "") -> Column:
    """Check whether ``path`` exists and is not JSON null."""
    return _type_name(value, path) != "VOID"


def _get(value: Column, path: str, sql_type: str) -> Column:
    return F.try_variant_get(value, f"$.{path}" if path else "$", sql_type)


def _type_name(value: Column, path: str) -> Column:
    return F.coalesce(F.schema_of_variant(_get(value, path, "variant")), F.lit("VOID"))


def _get_if_type(sql_type: str, value: Column, path: str) -> Column:
    return F.when(_type_name(value, path) == sql_type, _get(value, path, sql_type))

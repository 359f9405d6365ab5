"""Column-level DataFrame helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def named(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def with_column_computed_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column so that it is evaluated only once per row.

    Catalyst inlines a projected expression into every downstream filter that references it, so
    parsing or scoring could run a dozen times per row. It never pushes a filter below the generator
    that produces the column, and exploding a single-element array leaves the rows unchanged.
    """
    computed = df.withColumn("_value", expr)
    return computed.select("*", F.explode(F.array("_value")).alias(name)).drop("_value")


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Like :func:`with_column_computed_once`, but add each field of a struct as a column."""
    return (
        df.withColumn("_value", struct_col)
        .select("*", F.inline(F.array("_value")))
        .drop("_value")
    )


def get_column_bounds(df: DataFrame, name: str) -> tuple[Column, Column]:
    """Return a column's min and max as literals, so that filters on them can be pushed down."""
    # Collect timestamps as epoch microseconds; Python datetimes would be converted to local time.
    is_timestamp = dict(df.dtypes)[name] == "timestamp"
    value_col = F.unix_micros(name) if is_timestamp else F.col(name)
    min_value, max_value = map(
        F.lit, df.agg(F.min(value_col), F.max(value_col)).first()
    )
    if is_timestamp:
        return F.timestamp_micros(min_value), F.timestamp_micros(max_value)
    return min_value, max_value

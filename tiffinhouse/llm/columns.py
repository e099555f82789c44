"""Helpers for reading and adding columns on a caller's DataFrame without column name conflicts."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8

from tiffinhouse.functions.columns import (
    with_pushdown_barrier,
    quoted,
    unique_column_name,
)


def quoted_col(name: str) -> Column:
    """Return the column with this exact name, even if it contains dots or backticks."""
    return col(quoted(name))


def sanitized_text(name: str) -> Column:
    """Return the column as a string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(quoted_col(name).cast("string"), lit("")))


def with_struct_fields(
    df: DataFrame, struct: Column, field_names: Iterable[str]
) -> DataFrame:
    """Add struct fields as top-level columns. The struct is evaluated once per row, regardless of downstream filters."""
    temp_col = unique_column_name(df.columns, "fields")
    fields = {name: col(temp_col)[name] for name in field_names}
    return (
        df.withColumn(temp_col, with_pushdown_barrier(struct))
        .withColumns(fields)
        .drop(temp_col)
    )

"""Text parsing helpers. Malformed input returns null instead of raising an error."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    expr,
    lit,
    regexp_substr,
    split,
    substring_index,
    transform,
    translate,
    trim,
)
from pyspark.sql.types import DataType

from tiffinhouse.functions.columns import as_column

INTEGER_PATTERN = r"[+-]?[0-9]+"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"
ISO_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
ISO_TIMESTAMP_PATTERN = ISO_DATE_PATTERN + r" [0-9]{2}:[0-9]{2}:[0-9]{2}"

# The only accepted format for each type. Spark's casts alone would also accept ' 7', '1e3' or '2024-1'.
_PATTERNS_BY_TYPE = {
    "integer": INTEGER_PATTERN,
    "long": INTEGER_PATTERN,
    "decimal": DECIMAL_PATTERN,
    "double": DECIMAL_PATTERN,
    "date": ISO_DATE_PATTERN,
    "timestamp_ntz": ISO_TIMESTAMP_PATTERN,
}


def parse_as(sql_expr: str, data_type: DataType) -> Column:
    """Cast a SQL string expression to ``data_type``, returning null if the value is malformed or out of range."""
    cast_expr = f"try_cast({sql_expr} AS {data_type.simpleString()})"
    pattern = _PATTERNS_BY_TYPE.get(data_type.typeName())
    return expr(
        rf"CASE WHEN {sql_expr} RLIKE r'\A(?:{pattern})\z' THEN {cast_expr} END"
        if pattern
        else cast_expr
    )


def extract_first_number(text: Column | str) -> Column:
    """Extract the first sequence of digits, so '50+ ratings' returns 50 and '1,200' returns 1."""
    return regexp_substr(as_column(text), lit("[0-9]+")).try_cast("bigint")


def extract_city(location: Column | str) -> Column:
    """Extract the city from an 'Area, City' location: the trimmed text after the last comma."""
    return trim(substring_index(location, ",", -1))


def split_comma_list(text: Column | str) -> Column:
    """Split a comma-separated list into its distinct, non-empty, trimmed items."""
    return array_distinct(
        array_remove(transform(split(text, ","), lambda item: trim(item)), "")
    )


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)

"""Helpers for column names and expressions."""

from collections.abc import Iterable
from itertools import count

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode


def as_column(col: Column | str) -> Column:
    """Convert a column name to a Column. A Column is returned unchanged."""
    return F.col(col) if isinstance(col, str) else col


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def unique_column_name(columns: Iterable[str], prefix: str) -> str:
    """Generate a temporary column name that does not collide with any of ``columns``."""
    existing_names = {name.lower() for name in columns}
    return next(
        name
        for suffix in count()
        if (name := f"_{prefix}{suffix}") not in existing_names
    )


def with_pushdown_barrier(expr: Column) -> Column:
    """Wrap an expensive expression for ``withColumn`` so that Catalyst cannot inline it into downstream filters."""
    return explode(array(expr))

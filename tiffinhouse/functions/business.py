"""Shared business definitions that must be consistent across all tables and reports."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, trunc, weekday, when

from tiffinhouse.functions.columns import as_column
from tiffinhouse.functions.numbers import total

# Valid order statuses, exactly as they appear in the orders feed.
DELIVERED = "Delivered"
CANCELLED = "Cancelled"
REFUNDED = "Refunded"
ORDER_STATUSES = (DELIVERED, CANCELLED, REFUNDED)


def is_delivered() -> Column:
    """Return whether ``order_status`` is exactly 'Delivered'. Never null."""
    return col("order_status").eqNullSafe(DELIVERED)


def is_cancelled() -> Column:
    """Return whether ``order_status`` is exactly 'Cancelled'. Never null."""
    return col("order_status").eqNullSafe(CANCELLED)


def delivered_sales() -> Column:
    """Sum ``sales_amount`` over delivered orders (gross merchandise value), returning 0 if there are none."""
    return total(when(is_delivered(), col("sales_amount")))


def month_of(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def is_weekend(date_col: Column | str) -> Column:
    """Return whether a date is a Saturday or a Sunday."""
    return weekday(date_col) >= 5


def age_segment(age: Column | str) -> Column:
    """Bucket a customer's age into a generational marketing segment."""
    age = as_column(age)
    return (
        when(age.isNull(), "Unknown")
        .when(age < 25, "Gen Z")
        .when(age < 40, "Millennial")
        .when(age < 55, "Gen X")
        .otherwise("Boomer")
    )


def initial_high_water_mark() -> Column:
    """Return the default high-water mark for a fact table that has no timestamps yet."""
    return timestamp_ntz_literal("1900-01-01")


def timestamp_ntz_literal(value: str | date) -> Column:
    """Return a ``timestamp_ntz`` literal. ``lit`` of a Python datetime would be shifted by the session time zone."""
    return lit(str(value)).cast("timestamp_ntz")

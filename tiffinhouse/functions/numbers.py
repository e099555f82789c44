"""Deterministic arithmetic whose results do not depend on partitioning."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide

from tiffinhouse.functions.columns import as_column

# Wide enough for any 64-bit integer, with six decimal places.
EXACT_DECIMAL_TYPE = "decimal(25,6)"


def total(col: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return coalesce(F.sum(col), lit(0))


def exact_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator`` as a decimal with scale 19, or null if the integer ``denominator`` is 0."""
    return try_divide(
        as_column(numerator).cast(EXACT_DECIMAL_TYPE),
        as_column(denominator).cast("decimal(19,0)"),
    )


def rounded_ratio(
    numerator: Column | str, denominator: Column | str, scale: int
) -> Column:
    """Return ``numerator / denominator`` rounded to ``scale`` decimal places, with ties rounded away from zero.

    The division uses decimals because a double cannot distinguish an exact half from a value just below it.
    """
    return F.round(exact_ratio(numerator, denominator), scale).cast("double")

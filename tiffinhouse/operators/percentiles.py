"""Exact percentiles from value counts.

Counting rows per group and value is a regular hash aggregation with a map-side combine, and the counts
can be summed incrementally across batches. Only each group's distinct values need sorting, not its rows.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def percentiles_from_counts(
    counts_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    frequency_col: str,
    percentiles: Mapping[str, int],
    also_sum: Sequence[str] = (),
) -> DataFrame:
    """Compute linearly interpolated percentiles of ``value_col`` per group, weighted by ``frequency_col``.

    Returns the keys, the sums of ``frequency_col`` and the ``also_sum`` columns, and one column per entry in
    ``percentiles``, such as ``{"p90": 90}``. Null values are included in the sums but not in the percentiles.
    """
    weight_sql = f"nvl2({value_col}, {frequency_col}, null)"
    window_sql = f"PARTITION BY {', '.join(keys)} ORDER BY {value_col}"
    cumulative_df = counts_df.selectExpr(
        "*",
        f"sum({weight_sql}) OVER ({window_sql} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS _through",
        f"sum({weight_sql}) OVER ({window_sql} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS _size",
    )
    agg_exprs = {name: f"sum({name})" for name in (frequency_col, *also_sum)}
    agg_exprs |= {
        name: _percentile_sql(value_col, percentile)
        for name, percentile in percentiles.items()
    }
    return cumulative_df.groupBy(*keys).agg(
        *(F.expr(f"{expr} AS {name}") for name, expr in agg_exprs.items())
    )


def _percentile_sql(value_col: str, percentile: int) -> str:
    # Positions are zero-based and scaled by 100, so they stay integers for any group size.
    position = f"(_size - 1) * {percentile}"
    lower = f"double(min({value_col}) FILTER (WHERE _through * 100 > {position}))"
    upper = (
        f"double(min({value_col}) FILTER (WHERE (_through - 1) * 100 >= {position}))"
    )
    return f"({lower} * 100 + ({upper} - {lower}) * max({position} % 100)) / 100"

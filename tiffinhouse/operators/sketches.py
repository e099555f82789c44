"""Whole-table sketches, merged in two stages so that no single task receives a sketch from every input split."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    spark_partition_id,
    struct,
)

from tiffinhouse.functions.numbers import total

# 2^14 registers: at most 16 KB per sketch and a standard error of 0.8%.
HLL_LOG_REGISTERS = 14
MERGE_GROUPS = 256


def distinct_sketch(column: str) -> Column:
    """Aggregate a column's non-null values into a mergeable HyperLogLog sketch.

    The values are hashed first because the sketch supports only a few types and ignores empty strings.
    """
    return hll_sketch_agg(
        expr(f"nvl2(`{column}`, xxhash64(`{column}`), null)"), HLL_LOG_REGISTERS
    )


def estimate_distinct_count(sketch_col: str) -> Column:
    """Aggregate a group's sketches into the estimated distinct count of their union."""
    return hll_sketch_estimate(hll_union_agg(sketch_col))


def profile_columns(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Compute exact row and null counts and an approximate distinct count for each column in a single scan."""
    indexed_cols = list(enumerate(columns or df.columns))
    partial_df = df.groupBy(_merge_group_id()).agg(
        count("*").alias("rows"),
        *(count(f"`{name}`").alias(f"filled_{i}") for i, name in indexed_cols),
        *(distinct_sketch(name).alias(f"sketch_{i}") for i, name in indexed_cols),
    )
    profiles = (
        struct(
            lit(name).alias("column_name"),
            total(f"filled_{i}").alias("filled"),
            estimate_distinct_count(f"sketch_{i}").alias("estimate"),
        )
        for i, name in indexed_cols
    )
    return (
        partial_df.agg(
            total("rows").alias("row_count"), array(*profiles).alias("profiles")
        )
        .select("row_count", inline("profiles"))
        .selectExpr(
            "column_name",
            "row_count",
            "row_count - filled AS null_count",
            "least(estimate, filled) AS distinct_values",
        )
    )


def find_heavy_hitters(
    df: DataFrame, column: str, min_share: float, error: float
) -> DataFrame:
    """Find the values that make up at least ``min_share`` of a column's non-null rows, using bounded memory.

    Returns the value, its count ``estimate`` and the exact ``total``. Estimates are off by less than half of
    ``error * total``, and no value with a share below ``min_share - error`` is returned.
    """
    # The error of Spark's frequent-items sketch is at most 3.5 / num_counters of the total.
    num_counters = int(8 / error)
    threshold = min_share - error / 2
    partial_df = (
        df.filter(col(column).isNotNull())
        .groupBy(_merge_group_id())
        .agg(
            expr(f"approx_top_k_accumulate(`{column}`, {num_counters})").alias(
                "sketch"
            ),
            count("*").alias("total"),
        )
    )
    merged_df = partial_df.groupBy(lit(True).alias("_all")).agg(
        expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
        F.sum("total").alias("total"),
    )
    return (
        merged_df.selectExpr(
            f"inline(approx_top_k_estimate(sketch, {int(1 / (min_share - error)) + 1}))",
            "total",
        )
        .filter(col("count") >= col("total") * threshold)
        .select(col("item").alias(column), col("count").alias("estimate"), "total")
    )


def _merge_group_id() -> Column:
    return (spark_partition_id() % MERGE_GROUPS).alias("_merge_group")

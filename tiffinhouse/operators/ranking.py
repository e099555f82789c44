"""Ranking and top-k selection that avoid sorting an entire group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    desc,
    desc_nulls_last,
    inline,
    pmod,
    struct,
    xxhash64,
)


def keep_top_groups(
    summary_df: DataFrame, key: str, measure_col: str, n: int
) -> DataFrame:
    """Return all rows for the top ``n`` keys by the sum of ``measure_col``, breaking ties by ascending key.

    The null key is ranked too (last in a tie) and can count towards ``n``, but its rows are not returned.

    ``summary_df`` must already be aggregated to a calendar grain, such as one row per key and month or hour.
    This bounds the rows per key, so they can be collected alongside the total and the input is computed only once.
    """
    top_groups_df = (
        summary_df.groupBy(key)
        .agg(
            F.sum(measure_col).alias("_total"),
            collect_list(struct(*summary_df.columns)).alias("_rows"),
        )
        .orderBy(desc_nulls_last("_total"), asc_nulls_last(key))
        .limit(n)
    )
    return top_groups_df.filter(col(key).isNotNull()).select(inline("_rows"))


def top_k_rows(
    df: DataFrame, order_by: Sequence[Column], k: int, rank_col: str
) -> DataFrame:
    """Return the first ``k`` rows by ``order_by``, with their 1-based rank as the first column."""
    top_df = df.orderBy(*order_by).limit(k)
    return top_df.select(
        F.row_number().over(Window.orderBy(*order_by)).alias(rank_col), "*"
    )


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``k`` rows of each group by ``order_by``, with their 1-based rank.

    Spark also applies the limit before the shuffle (a partial ``WindowGroupLimit``) for ``k`` below
    ``spark.sql.optimizer.windowGroupLimitThreshold``, so a skewed group shuffles at most ``k`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= k)


def rank_by_counts(
    df: DataFrame,
    key: str,
    count_cols: Sequence[str],
    item_col: str,
    rank_col: str,
    slices: int = 64,
) -> DataFrame:
    """Rank each key's rows from 1 by the non-null ``count_cols`` descending, without sorting a key in one task.

    Counts have low cardinality, so the rows form a few groups of equal counts, each split into ``slices``
    buckets by a hash of ``item_col``. Only the bucket sizes are accumulated per key; rows are numbered
    within their bucket. Ties are therefore broken in an arbitrary but deterministic order.
    """
    bucket_cols = [key, *count_cols, "_slice"]
    bucketed_df = df.withColumn("_slice", pmod(xxhash64(item_col), slices))
    cumulative_count = F.sum("count").over(
        Window.partitionBy(key).orderBy(*map(desc, count_cols), "_slice")
    )
    offsets_df = (
        bucketed_df.groupBy(*bucket_cols)
        .count()
        .select(*bucket_cols, (cumulative_count - col("count")).alias("_before"))
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy(*bucket_cols).orderBy(item_col)
    )
    return bucketed_df.join(offsets_df, bucket_cols).select(
        *df.columns, (col("_before") + rank_in_bucket).alias(rank_col)
    )

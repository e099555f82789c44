"""Deduplication of append-only tables to the latest record per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    row_number,
    spark_partition_id,
    struct,
    when,
)

LOAD_TIME_ORDER = ("loaded_at",)


def get_latest_records(
    df: DataFrame,
    key: str,
    order_by: Sequence[str] = LOAD_TIME_ORDER,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Return the latest record per non-null key by ``order_by``, breaking ties on the other columns from left to right.

    Nulls sort lowest. Partial aggregation runs before the shuffle, so a hot key shuffles one row per task.
    If ``columns`` is given, only the key and those columns are returned. Columns to the right of the last
    requested one cannot affect the result, so they are pruned from the scan.
    """
    output_cols = [key, *columns] if columns is not None else df.columns
    order_cols = _version_order_columns(df, key, order_by)
    while len(order_cols) > 1 and order_cols[-1] not in output_cols:
        order_cols.pop()
    latest_df = (
        df.filter(col(key).isNotNull())
        .groupBy(key)
        .agg(F.max(struct(*order_cols)).alias("_newest"))
    )
    return latest_df.select(key, "_newest.*").select(*output_cols)


def flag_latest_records(
    df: DataFrame, key: str, flag_col: str, order_by: Sequence[str] = LOAD_TIME_ORDER
) -> DataFrame:
    """Add ``flag_col``, true on the single row per key that ``get_latest_records`` selects, even among exact duplicates.

    Rows are ranked within their input partition first, then each partition's latest row is ranked per key. For a hot
    key, a task therefore receives at most one input partition plus one row from each of the others.
    """
    latest_first = [desc(name) for name in _version_order_columns(df, key, order_by)]
    is_latest_in_group = (
        row_number().over(Window.partitionBy(key, "_heat").orderBy(*latest_first)) == 1
    )
    global_group_id = -1
    return (
        df.withColumn("_heat", spark_partition_id())
        .withColumn(
            "_heat",
            when(is_latest_in_group & col(key).isNotNull(), global_group_id).otherwise(
                col("_heat")
            ),
        )
        .withColumn(flag_col, is_latest_in_group & (col("_heat") == global_group_id))
        .drop("_heat")
    )


def _version_order_columns(
    df: DataFrame, key: str, order_by: Sequence[str]
) -> list[str]:
    return [
        *order_by,
        *(name for name in df.columns if name != key and name not in order_by),
    ]

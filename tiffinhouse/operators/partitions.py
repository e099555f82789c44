"""Partitioning helpers for cases where Spark's size estimates are misleading."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import greatest


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's initial number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for the DataFrame, which for a plain scan is the total file size."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_broadcastable(df: DataFrame) -> bool:
    """Whether the rows are within ``spark.sql.autoBroadcastJoinThreshold``. No job is run."""
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def repartition_by_keys(
    df: DataFrame, *keys: str, num_partitions: int | None = None
) -> DataFrame:
    """Hash-partition by ``keys`` before a step that is far more expensive than its input size suggests.

    AQE coalesces small shuffles into a few partitions unless the partition count is explicit.
    """
    return df.repartition(num_partitions or get_shuffle_partitions(df), *keys)


def rebalance_for_write(df: DataFrame, partition_col: str) -> DataFrame:
    """Cluster rows by a partition column before writing, splitting large partitions across several tasks.

    Rebalancing is size-based, so a single task would write all the tiny files of a small table. If the whole input
    fits in one task, nothing needs splitting and the rows are hash-partitioned instead. The output files are the same.
    """
    scans = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    input_bytes = sum(
        int(scans.apply(i).stats().sizeInBytes()) for i in range(scans.size())
    )
    is_small = input_bytes <= df.sparkSession._jconf.filesMaxPartitionBytes()
    return (
        repartition_by_keys(df, partition_col)
        if is_small
        else df.hint("rebalance", partition_col)
    )


def clear_output_partitioning(df: DataFrame, key: str) -> DataFrame:
    """Return the same rows, hiding from the planner that they are partitioned by ``key``.

    AQE splits a skewed join key across tasks only if both sides come directly from a shuffle and the
    next operator does not rely on the join's output partitioning. An aggregation on the join key, before
    or after the join, prevents that. ``greatest(key, key)`` leaves the values unchanged but forces the shuffle.
    """
    return df.withColumn(key, greatest(key, key))

"""Joins that are robust to skewed join keys."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    explode,
    last,
    lit,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from tiffinhouse.functions.columns import unique_column_name
from tiffinhouse.operators.partitions import (
    clear_output_partitioning,
    get_shuffle_partitions,
    is_broadcastable,
)
from tiffinhouse.operators.sketches import find_heavy_hitters

# Caps the sketch size and the hot key list regardless of the partition count. Less frequent keys are joined unsalted.
MAX_HOT_KEYS = 10_000


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join many-to-one against a table just aggregated by the join key, so that AQE can still split a hot key.

    This adds no overhead when ``lookup_df`` is small enough for Spark to broadcast.
    """
    return df.join(clear_output_partitioning(lookup_df, key), key, how)


def salted_join(
    left_df: DataFrame,
    right_df: DataFrame,
    key: str,
    how: str = "inner",
    unique: bool = False,
) -> DataFrame:
    """Run an inner, left, semi or anti join on raw rows, detecting hot keys and salting them across many tasks.

    AQE measures skew in compressed bytes, so it underestimates a key whose rows are all duplicates.
    Here one pass over the join key finds the keys that would fill a shuffle partition on their own. Their rows are
    salted by input partition ID, which is stable across task retries, with more salts for more frequent keys,
    and the matching rows on the other side are replicated to each salt. Detection is skipped for ``right_df`` if its
    keys are declared ``unique`` (nearly unique is enough), and for both sides if one is small enough to broadcast.
    """
    is_inner = how == "inner"
    if is_broadcastable(right_df) or (is_inner and is_broadcastable(left_df)):
        return left_df.join(right_df, key, how)
    # Only an inner join can safely replicate ``left_df``: other join types would emit every unmatched replica.
    left_hot_keys = _detect_hot_keys(left_df, key)
    right_hot_keys = _detect_hot_keys(right_df, key) if is_inner and not unique else {}
    if is_inner and not left_hot_keys and not right_hot_keys:
        # Without a salt column, a side that was just aggregated by the join key avoids another shuffle.
        return left_df.join(right_df, key)
    left_salts = {
        value: stats.salts
        for value, stats in left_hot_keys.items()
        if value not in right_hot_keys or stats.rows >= right_hot_keys[value].rows
    }
    right_salts = {
        value: stats.salts
        for value, stats in right_hot_keys.items()
        if value not in left_salts
    }
    salt_col = unique_column_name([*left_df.columns, *right_df.columns], "salt")

    def add_salt(df: DataFrame, own_salts: dict, other_salts: dict) -> DataFrame:
        num_salts = when(col(key).isNull(), get_shuffle_partitions(df)).otherwise(
            _salt_count(key, own_salts)
        )
        first_salt = spark_partition_id() % num_salts
        return df.withColumn(
            salt_col,
            explode(
                sequence(first_salt, first_salt + _salt_count(key, other_salts) - 1)
            ),
        )

    return (
        add_salt(left_df, left_salts, right_salts)
        .join(add_salt(right_df, right_salts, left_salts), [key, salt_col], how)
        .drop(salt_col)
    )


def distinct_keys(df: DataFrame, column: str, alias: str | None = None) -> DataFrame:
    """Return the distinct non-null values of a column, renamed to ``alias`` if given."""
    return (
        df.filter(col(column).isNotNull())
        .select(col(column).alias(alias or column))
        .distinct()
    )


def flag_key_exists(
    df: DataFrame, column: str, parent_df: DataFrame, parent_column: str, flag_col: str
) -> DataFrame:
    """Add ``flag_col``, true if the row's key exists in the parent table. Duplicate parent keys cause no fan-out."""
    parent_keys_df = distinct_keys(parent_df, parent_column, column).withColumn(
        flag_col, lit(True)
    )
    return salted_join(df, parent_keys_df, column, "left").select(
        *df.columns, col(flag_col).isNotNull().alias(flag_col)
    )


def as_of_join(
    events_df: DataFrame, states_df: DataFrame, key: str, time_col: str
) -> DataFrame:
    """Join each event to the latest state for its key at or before the event time, with nulls if there is none.

    Events and states are unioned into one timeline per key, so an event never matches more than one
    state. Aggregate both sides to one row per key and time first: a key's timeline is then at most
    twice the number of distinct times, regardless of how many rows the key had.
    """
    state_cols = [name for name in states_df.columns if name not in (key, time_col)]
    changes_df = states_df.dropna(subset=[key, time_col]).select(
        key, time_col, struct(*state_cols).alias("_state")
    )
    timeline_df = events_df.unionByName(
        changes_df, allowMissingColumns=True
    ).withColumn("_event", col("_state").isNull())
    running_window = (
        Window.partitionBy(key)
        .orderBy(time_col, "_event")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        timeline_df.withColumn(
            "_state", last("_state", ignorenulls=True).over(running_window)
        )
        .filter("_event")
        .select(*events_df.columns, "_state.*")
    )


class _HotKey(NamedTuple):
    rows: int
    salts: int


def _detect_hot_keys(df: DataFrame, key: str) -> dict[object, _HotKey]:
    """Find up to two hot keys per shuffle partition, with power-of-two salt counts sized for half a partition per salt."""
    num_partitions = min(max(get_shuffle_partitions(df), 2), MAX_HOT_KEYS // 2)
    heavy_hitters = find_heavy_hitters(
        df, key, 1 / num_partitions, 0.5 / num_partitions
    ).collect()
    return {
        value: _HotKey(count, 2 << (count * num_partitions // total).bit_length())
        for value, count, total in heavy_hitters
    }


def _salt_count(key: str, salts_by_key: Mapping[object, int]) -> Column:
    """Return the number of salts for a row's key, which is 1 unless the key is hot."""
    count_expr = lit(1)
    for num_salts in sorted(set(salts_by_key.values())):
        count_expr = when(
            col(key).isin(
                [value for value in salts_by_key if salts_by_key[value] == num_salts]
            ),
            num_salts,
        ).otherwise(count_expr)
    return count_expr

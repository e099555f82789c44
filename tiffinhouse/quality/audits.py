"""Audits for rows missed by loads, rows dropped or duplicated by joins, and totals that do not reconcile."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    explode,
    expr,
    greatest,
    lead,
    lit,
    sequence,
    sqrt,
    to_date,
    weekday,
    when,
)

from tiffinhouse.functions.business import initial_high_water_mark
from tiffinhouse.functions.numbers import total
from tiffinhouse.operators.joins import lookup_join
from tiffinhouse.operators.tally import union_all
from tiffinhouse.operators.versions import get_latest_records


class ForeignKey(NamedTuple):
    """A column whose values should each occur exactly once in a parent table."""

    child_table: str
    child_column: str
    parent_table: str
    parent_column: str


FOREIGN_KEYS = (
    ForeignKey("raw_orders", "user_id", "raw_users", "user_id"),
    ForeignKey("raw_orders", "r_id", "raw_restaurants", "id"),
    ForeignKey("raw_order_items", "r_id", "raw_restaurants", "id"),
    ForeignKey("raw_order_items", "order_id", "raw_orders", "order_id"),
    ForeignKey("raw_order_items", "f_id", "raw_food", "f_id"),
    ForeignKey("raw_reviews", "restaurant_id", "raw_restaurants", "id"),
    ForeignKey("review_enriched", "review_id", "raw_reviews", "review_id"),
)


def find_missed_orders(orders_df: DataFrame) -> DataFrame:
    """Return the order rows that daily incremental loads miss, with the run's high-water mark and the reason."""
    loads_df = orders_df.filter("order_id IS NOT NULL").withColumn(
        "load_day", to_date("loaded_at")
    )
    # One row per calendar day, which bounds both the window and the broadcast.
    prior_days_window = Window.orderBy("load_day").rowsBetween(
        Window.unboundedPreceding, -1
    )
    high_water_marks_df = (
        loads_df.groupBy("load_day")
        .agg(F.max("order_timestamp").alias("latest"))
        .select(
            "load_day",
            coalesce(
                F.max("latest").over(prior_days_window), initial_high_water_mark()
            ).alias("mark"),
            count("*").over(prior_days_window).alias("earlier_runs"),
        )
        .filter("earlier_runs > 0")
    )
    missed_df = loads_df.join(broadcast(high_water_marks_df), "load_day").filter(
        "order_timestamp IS NULL OR order_timestamp <= mark"
    )
    first_loads_df = loads_df.groupBy("order_id").agg(
        F.min("load_day").alias("first_day")
    )
    reason = (
        when(col("order_timestamp").isNull(), "no_timestamp")
        .when(col("first_day") < col("load_day"), "known_order")
        .when(col("order_timestamp") == col("mark"), "at_mark")
        .otherwise("late")
    )
    return lookup_join(missed_df, first_loads_df, "order_id").select(
        "order_id",
        "order_timestamp",
        "loaded_at",
        "order_status",
        "sales_amount",
        "mark",
        reason.alias("reason"),
    )


def audit_foreign_keys(
    tables: Mapping[str, DataFrame], foreign_keys: Sequence[ForeignKey] = FOREIGN_KEYS
) -> DataFrame:
    """For each foreign key, count the child rows that a join would drop (null, orphan) or duplicate (ambiguous)."""
    return union_all(
        _audit_foreign_key(tables[fk.child_table], tables[fk.parent_table], fk)
        for fk in foreign_keys
    )


def find_mismatched_orders(
    orders_df: DataFrame, order_lines_df: DataFrame
) -> DataFrame:
    """Reconcile the latest orders with their latest lines, returning mismatched totals and lines that have no order."""
    order_totals_df = get_latest_records(
        orders_df, "order_id", columns=["items_count", "sales_qty", "subtotal"]
    )
    line_totals_df = (
        get_latest_records(
            order_lines_df,
            "order_item_id",
            columns=["order_id", "quantity", "line_amount"],
        )
        .filter("order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(
            count("*").alias("line_count"),
            F.sum("quantity").alias("line_qty"),
            F.sum("line_amount").alias("line_total"),
        )
    )
    mismatch_type = (
        when(col("has_order").isNull(), "no_order")
        .when(col("line_count") == 0, "no_lines")
        .when(_is_distinct_from("items_count", "line_count"), "count")
        .when(_is_distinct_from("sales_qty", "line_qty"), "quantity")
        .when(_is_distinct_from("subtotal", "line_total"), "amount")
    )
    return (
        order_totals_df.withColumn("has_order", lit(True))
        .join(line_totals_df, "order_id", "full")
        .fillna(0, ["line_count", "line_qty", "line_total"])
        .withColumn("problem", mismatch_type)
        .filter("problem IS NOT NULL")
        .select(
            "order_id",
            "problem",
            "items_count",
            "line_count",
            "sales_qty",
            "line_qty",
            "subtotal",
            "line_total",
        )
    )


def find_mischarged_orders(orders_df: DataFrame) -> DataFrame:
    """Return the latest orders whose amount paid is not subtotal - discount + fee + tax. Null components count as 0."""
    component_cols = ["subtotal", "discount", "delivery_fee", "gst"]
    return (
        get_latest_records(
            orders_df, "order_id", columns=[*component_cols, "sales_amount"]
        )
        .fillna(0, component_cols)
        .selectExpr(
            "order_id",
            "sales_amount",
            "subtotal - discount + delivery_fee + gst AS expected_amount",
        )
        .filter(_is_distinct_from("sales_amount", "expected_amount"))
        .withColumn("difference", col("sales_amount") - col("expected_amount"))
    )


def audit_menu_deviations(order_lines_df: DataFrame, menu_df: DataFrame) -> DataFrame:
    """For each restaurant, count the order lines that are off the menu or priced outside the listed price range."""
    sales_df = (
        order_lines_df.dropna(subset=["r_id", "f_id"])
        .groupBy("r_id", "f_id", "price")
        .agg(count("*").alias("lines"), F.sum("quantity").alias("units"))
    )
    price_ranges_df = menu_df.groupBy("r_id", "f_id").agg(
        F.min("price").alias("lowest"),
        F.max("price").alias("highest"),
        lit(True).alias("on_menu"),
    )
    return (
        sales_df.join(price_ranges_df, ["r_id", "f_id"], "left")
        .groupBy(col("r_id").alias("restaurant_id"))
        .agg(
            F.sum("lines").alias("lines"),
            total(expr("IF(on_menu, 0, lines)")).alias("off_menu_lines"),
            total(expr("IF(price < lowest, lines, 0)")).alias("underpriced_lines"),
            total(expr("IF(price > highest, lines, 0)")).alias("overpriced_lines"),
            total(expr("IF(price > highest, (price - highest) * units, 0)")).alias(
                "overcharge"
            ),
        )
    )


def audit_load_volumes(
    tables: Mapping[str, DataFrame], lookback_weeks: int = 4, tolerance: float = 0.5
) -> DataFrame:
    """Compare the rows loaded per table and day with the mean for the same weekday over the prior ``lookback_weeks``.

    A day between a table's first and last load is flagged ``unusual`` if it deviates by more than ``tolerance`` times
    that mean and by more than about four Poisson standard deviations. A missed load appears as 0 rows.
    """
    load_date = to_date("loaded_at").alias("day")
    loads_df = union_all(
        df.select(lit(name).alias("table_name"), load_date)
        for name, df in tables.items()
    )
    day_before_next_load = date_sub(
        lead("day").over(Window.partitionBy("table_name").orderBy("day")), 1
    )
    prior_weeks_window = (
        Window.partitionBy("table_name", weekday("load_day"))
        .orderBy("load_day")
        .rowsBetween(-lookback_weeks, -1)
    )
    max_deviation = greatest(
        col("usual_rows") * tolerance, sqrt(col("usual_rows") + 1) * 4
    )
    return (
        loads_df.groupBy("table_name", "day")
        .count()
        .withColumn("days", sequence("day", coalesce(day_before_next_load, "day")))
        .withColumn("load_day", explode("days"))
        .selectExpr(
            "table_name", "load_day", "IF(load_day = day, count, 0) AS row_count"
        )
        .withColumn("usual_rows", avg("row_count").over(prior_weeks_window))
        .withColumn(
            "unusual",
            (F.abs(col("row_count") - col("usual_rows")) > max_deviation).eqNullSafe(
                True
            ),
        )
    )


def _audit_foreign_key(
    child_df: DataFrame, parent_df: DataFrame, fk: ForeignKey
) -> DataFrame:
    # Counting both sides per value takes one shuffle and no join, so a hot key adds no extra cost.
    child_keys_df = child_df.selectExpr(
        f"`{fk.child_column}` AS value", "1 AS children", "0 AS parents"
    )
    parent_keys_df = parent_df.selectExpr(
        f"`{fk.parent_column}` AS value", "0 AS children", "1 AS parents"
    )
    key_counts_df = (
        child_keys_df.unionByName(parent_keys_df)
        .groupBy("value")
        .agg(F.sum("children").alias("children"), F.sum("parents").alias("parents"))
    )
    is_not_null = col("value").isNotNull()
    child_count = col("children")
    is_orphan = is_not_null & (col("parents") == 0)
    return key_counts_df.agg(
        lit(fk.child_table).alias("child_table"),
        lit(fk.child_column).alias("child_column"),
        total(child_count).alias("child_rows"),
        total(when(~is_not_null, child_count)).alias("null_rows"),
        total(when(is_orphan, child_count)).alias("orphan_rows"),
        total(when(is_not_null & (col("parents") > 1), child_count)).alias(
            "ambiguous_rows"
        ),
        count_if(is_orphan).alias("orphan_values"),
    )


def _is_distinct_from(left_col: str, right_col: str) -> Column:
    return ~col(left_col).eqNullSafe(col(right_col))

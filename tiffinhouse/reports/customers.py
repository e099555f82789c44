"""Active customer and cohort retention reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_format,
    explode,
    first,
    lit,
    months_between,
)

from tiffinhouse.functions.business import is_delivered, month_of
from tiffinhouse.functions.text import extract_city
from tiffinhouse.operators.sketches import estimate_distinct_count, distinct_sketch
from tiffinhouse.operators.versions import get_latest_records


def retention_by_cohort(orders: DataFrame) -> DataFrame:
    """Compute monthly retention, with customers grouped into cohorts by the month of their first delivered order."""
    # Deduplicate to one row per customer and month, so the window partitions below are bounded by the month count.
    customer_months = (
        get_latest_records(
            orders, "order_id", columns=["order_date", "user_id", "order_status"]
        )
        .filter(is_delivered())
        .dropna(subset=["user_id", "order_date"])
        .select("user_id", month_of("order_date").alias("month"))
        .distinct()
    )
    cohort_size = first("customers").over(
        Window.partitionBy("cohort_month").orderBy("months_since")
    )
    return (
        customer_months.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("user_id"))
        )
        .groupBy(
            "cohort_month",
            months_between("month", "cohort_month").cast("int").alias("months_since"),
        )
        .agg(count("*").alias("customers"))
        .withColumn("retention", col("customers") / cohort_size)
    )


def build_customer_sketches(orders: DataFrame) -> DataFrame:
    """Return the order count and a mergeable distinct-count sketch of customers per city and month."""
    return (
        orders.dropna(subset=["user_id", "restaurant_city", "order_date"])
        .groupBy(
            extract_city("restaurant_city").alias("city"),
            month_of("order_date").alias("month"),
        )
        .agg(
            count("*").alias("orders"),
            distinct_sketch("user_id").alias("customer_sketch"),
        )
    )


def estimate_active_customers(sketches: DataFrame) -> DataFrame:
    """Roll up order counts and approximate distinct customers per city by month, by year and overall ('all').

    For any other range of months, filter the sketches first and read the 'all' rows.
    """
    periods = array(
        date_format("month", "yyyy-MM"), date_format("month", "yyyy"), lit("all")
    )
    return (
        sketches.withColumn("period", explode(periods))
        .groupBy("city", "period")
        .agg(
            F.sum("orders").alias("orders"),
            estimate_distinct_count("customer_sketch").alias("customers"),
        )
    )

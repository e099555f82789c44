"""Sales breakdowns by restaurant, city, cuisine, payment method and customer segment."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_if,
    explode_outer,
    greatest,
    lit,
    struct,
    when,
)

from tiffinhouse.functions.business import (
    age_segment,
    delivered_sales,
    is_cancelled,
    is_delivered,
    month_of,
)
from tiffinhouse.functions.numbers import rounded_ratio, total
from tiffinhouse.functions.text import extract_city, split_comma_list
from tiffinhouse.operators.joins import as_of_join
from tiffinhouse.operators.versions import get_latest_records


def sales_by_restaurant(orders: DataFrame) -> DataFrame:
    """Return the order row count and delivered revenue per restaurant ID."""
    return orders.groupBy(col("r_id").alias("restaurant_id")).agg(
        count("*").alias("orders"), delivered_sales().alias("revenue")
    )


def sales_by_month_and_city(orders: DataFrame) -> DataFrame:
    """Return the order count and delivered sales per month and city, using only each order's latest version."""
    return (
        get_latest_records(
            orders,
            "order_id",
            columns=["order_date", "restaurant_city", "order_status", "sales_amount"],
        )
        .filter("order_date IS NOT NULL")
        .groupBy(
            month_of("order_date").alias("month"),
            extract_city("restaurant_city").alias("city"),
        )
        .agg(count("*").alias("orders"), delivered_sales().alias("gmv"))
    )


def sales_by_cuisine(orders: DataFrame) -> DataFrame:
    """Return monthly delivered sales per cuisine, allocating each order's sales evenly across its cuisines."""
    # Pre-aggregate by cuisine list, so each list is split once per month instead of once per order.
    cuisine_list_totals = (
        orders.filter(is_delivered())
        .groupBy(month_of("order_date").alias("month"), "cuisine")
        .agg(count("*").alias("orders"), total("sales_amount").alias("sales"))
        .withColumn("names", split_comma_list("cuisine"))
    )
    # Use decimals for a deterministic total; a sum of doubles depends on row order.
    share = col("sales").cast("decimal(19,0)") / greatest(
        array_size("names"), lit(1)
    ).cast("decimal(14,0)")
    return (
        cuisine_list_totals.select(
            "month",
            explode_outer("names").alias("cuisine"),
            "orders",
            share.alias("share"),
        )
        .groupBy("month", "cuisine")
        .agg(
            F.sum("orders").alias("orders"), F.sum("share").cast("double").alias("gmv")
        )
    )


def sales_by_payment_method(orders: DataFrame) -> DataFrame:
    """Return orders, monthly order share, cancellation rate, sales and discounts per month and payment method."""
    metrics = orders.groupBy(
        month_of("order_date").alias("month"), "payment_method"
    ).agg(
        count("*").alias("orders"),
        rounded_ratio(count_if(is_cancelled()), count("*"), 4).alias("cancel_rate"),
        delivered_sales().alias("gmv"),
        total(when(is_delivered(), col("discount"))).alias("discounts"),
    )
    return metrics.withColumn(
        "order_share", col("orders") / F.sum("orders").over(Window.partitionBy("month"))
    )


def sales_by_segment(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Return orders, customers and sales per age segment and income band, using profiles as of order load time."""
    load_totals = orders.groupBy("user_id", "loaded_at").agg(
        count("*").alias("orders"), delivered_sales().alias("gmv")
    )
    tie_break_columns = [
        "name",
        "email",
        "age",
        "gender",
        "marital_status",
        "occupation",
        "monthly_income",
    ]
    profiles = (
        users.groupBy("user_id", "loaded_at")
        .agg(F.max(struct(*tie_break_columns)).alias("profile"))
        .select(
            "user_id",
            "loaded_at",
            age_segment("profile.age").alias("age_segment"),
            "profile.monthly_income",
        )
    )
    # The per-customer aggregation reuses the join's partitioning, so counting customers needs no extra shuffle.
    sum_exprs = [F.sum("orders").alias("orders"), F.sum("gmv").alias("gmv")]
    return (
        as_of_join(load_totals, profiles, "user_id", "loaded_at")
        .groupBy("user_id", "age_segment", "monthly_income")
        .agg(*sum_exprs)
        .groupBy("age_segment", "monthly_income")
        .agg(*sum_exprs, count("user_id").alias("customers"))
        .select("age_segment", "monthly_income", "orders", "customers", "gmv")
    )

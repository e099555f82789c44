"""Entry points that rebuild a single model from a data directory.

Each writes its table to ``warehouse_dir`` (by default a new directory in the shared scratch space) and
returns the written rows. Readers see the previous version of the table until the new one is complete.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tiffinhouse.models import dimensions, facts, marts
from tiffinhouse.sources.raw import read_table, read_tables
from tiffinhouse.sources.warehouse import Warehouse


def read_order_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw orders and transform them into the order fact, without writing it."""
    return facts.build_order_fact(read_table(spark, data_dir, "raw_orders"))


def read_restaurant_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw listings and transform them into the restaurant dimension, without writing it."""
    return dimensions.build_restaurant_dimension(
        read_table(spark, data_dir, "raw_restaurants")
    )


def dim_customer(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the customer dimension, with demographics and an age segment."""
    users_df = read_table(spark, data_dir, "raw_users", declared=False)
    return Warehouse(spark, warehouse_dir).store(
        "dim_customer", dimensions.build_customer_dimension(users_df)
    )


def customer_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the customer history (SCD Type 2): every profile version with its validity interval."""
    history_df = dimensions.build_customer_history(
        read_table(spark, data_dir, "raw_users")
    )
    return Warehouse(spark, warehouse_dir).store("customer_history", history_df)


def dim_restaurants(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the restaurant dimension from the listings as scraped."""
    return Warehouse(spark, warehouse_dir).store(
        "dim_restaurants", read_restaurant_dimension(spark, data_dir)
    )


def dim_food(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the food dimension: dishes and whether they are vegetarian."""
    food_df = read_table(spark, data_dir, "raw_food")
    return Warehouse(spark, warehouse_dir).store(
        "dim_food", dimensions.build_food_dimension(food_df)
    )


def fct_orders(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Fully rebuild the order fact, including late-arriving and duplicate rows."""
    return Warehouse(spark, warehouse_dir).store(
        "fct_orders", read_order_fact(spark, data_dir)
    )


def fact_order_items(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Fully rebuild the order-line fact."""
    order_lines_df = facts.build_order_line_fact(
        *read_tables(spark, data_dir, "raw_order_items", "raw_orders")
    )
    return Warehouse(spark, warehouse_dir).store("fact_order_items", order_lines_df)


def mart_city_revenue(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the mart of monthly orders, cancellation rate, sales and average order value for the top 15 cities by sales."""
    mart_df = marts.city_revenue(read_order_fact(spark, data_dir))
    return Warehouse(spark, warehouse_dir).store("mart_city_revenue", mart_df)


def mart_delivery_sla(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the mart of median and p90 delivery minutes per hour of day for the 15 busiest cities."""
    mart_df = marts.delivery_sla(read_order_fact(spark, data_dir))
    return Warehouse(spark, warehouse_dir).store("mart_delivery_sla", mart_df)


def mart_restaurant_performance(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the mart of orders, revenue, mean rating and mean delivery time per restaurant."""
    mart_df = marts.restaurant_performance(
        read_order_fact(spark, data_dir), read_restaurant_dimension(spark, data_dir)
    )
    return Warehouse(spark, warehouse_dir).store("mart_restaurant_performance", mart_df)


def mart_review_insights(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the mart of labelled reviews aggregated by city, topic and sentiment."""
    labels_df, reviews_df = read_tables(
        spark, data_dir, "review_enriched", "raw_reviews"
    )
    mart_df = marts.review_insights(
        labels_df, reviews_df, read_restaurant_dimension(spark, data_dir)
    )
    return Warehouse(spark, warehouse_dir).store("mart_review_insights", mart_df)


def daily_city_revenue(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    calendar: tuple[date, date] | None = None,
) -> DataFrame:
    """Build orders and sales per city and calendar day, with a rolling seven-day total. Covers all days by default."""
    mart_df = marts.daily_revenue(read_order_fact(spark, data_dir), calendar)
    return Warehouse(spark, warehouse_dir).store("daily_city_revenue", mart_df)


def clean_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse city, rating, rating count and cost from the listings' text fields. Nothing is written."""
    return dimensions.clean_listings(read_table(spark, data_dir, "raw_restaurants"))

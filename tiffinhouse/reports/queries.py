"""Entry points that each compute one report from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tiffinhouse.models.queries import read_order_fact
from tiffinhouse.reports import customers, delivery, dishes, restaurants, reviews, sales
from tiffinhouse.sources.raw import read_table, read_tables
from tiffinhouse.sources.warehouse import Warehouse


def cuisine_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales per individual cuisine."""
    return sales.sales_by_cuisine(read_table(spark, data_dir, "raw_orders"))


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly orders, cancellation rate, sales and discounts by payment method."""
    return sales.sales_by_payment_method(read_table(spark, data_dir, "raw_orders"))


def segment_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales by age segment and income band, using each customer's profile as of the order's load time."""
    return sales.sales_by_segment(
        *read_tables(spark, data_dir, "raw_orders", "raw_users")
    )


def restaurant_rank_in_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 restaurants per city, with their share of the city's sales."""
    return restaurants.rank_within_city(read_table(spark, data_dir, "raw_orders"))


def restaurant_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales, cancellation, delivery time and review sentiment metrics per restaurant."""
    return restaurants.build_scorecard(
        *read_tables(spark, data_dir, "raw_orders", "raw_reviews", "review_enriched")
    )


def sla_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each restaurant's deliveries that exceeded the p90 delivery time for their city and hour."""
    return delivery.breaches_by_restaurant(read_order_fact(spark, data_dir))


def approx_delivery_sla(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate p50, p90 and p99 delivery times per city and hour."""
    return delivery.estimate_delivery_percentiles(read_order_fact(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly customer retention for each first-order cohort."""
    return customers.retention_by_cohort(read_table(spark, data_dir, "raw_orders"))


def approx_active_customers(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write a customer sketch per city and month, then roll them up into monthly, yearly and all-time estimates."""
    sketches = customers.build_customer_sketches(
        read_table(spark, data_dir, "raw_orders")
    )
    return customers.estimate_active_customers(
        Warehouse(spark, warehouse_dir).store("customer_sketches", sketches)
    )


def top_dishes_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling dishes per city."""
    return dishes.best_sellers_by_city(
        *read_tables(spark, data_dir, "raw_order_items", "raw_orders", "raw_food")
    )


def approx_top_dishes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dishes that appear on at least 0.5% of order lines, using bounded memory."""
    return dishes.find_frequent_dishes(read_table(spark, data_dir, "raw_order_items"))


def frequent_dish_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sets of two to four dishes that are frequently ordered together."""
    return dishes.dishes_ordered_together(
        read_table(spark, data_dir, "raw_order_items")
    )


def review_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sentiment and topic distributions of the label table."""
    return reviews.label_breakdown(read_table(spark, data_dir, "review_enriched"))


def sentiment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labelling coverage, backlog and negative sentiment per month."""
    return reviews.monthly_sentiment(
        *read_tables(spark, data_dir, "raw_reviews", "review_enriched")
    )


def sentiment_vs_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the model's sentiment labels with customer star ratings."""
    return reviews.sentiment_by_stars(
        *read_tables(spark, data_dir, "raw_reviews", "review_enriched")
    )


def top_key_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent issues per topic."""
    return reviews.top_issues_by_topic(
        *read_tables(spark, data_dir, "raw_reviews", "review_enriched")
    )

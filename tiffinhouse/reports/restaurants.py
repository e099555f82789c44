"""Restaurant rankings and scorecards."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    first,
    struct,
    try_divide,
    when,
)

from tiffinhouse.functions.business import delivered_sales, is_cancelled, is_delivered
from tiffinhouse.functions.text import extract_city
from tiffinhouse.operators.percentiles import percentiles_from_counts
from tiffinhouse.operators.ranking import top_k_per_group
from tiffinhouse.operators.versions import get_latest_records
from tiffinhouse.reports.reviews import join_reviews_with_labels


def rank_within_city(orders: DataFrame, k: int = 20) -> DataFrame:
    """Return the top ``k`` restaurants per city by revenue, with their share of the city's revenue."""
    sales = (
        orders.dropna(subset=["r_id", "restaurant_city"])
        .groupBy(
            extract_city("restaurant_city").alias("city"),
            col("r_id").alias("restaurant_id"),
        )
        .agg(count("*").alias("orders"), delivered_sales().alias("revenue"))
    )
    # Rank each city's total as an extra row that always sorts first. This scans the orders only once and
    # limits the window that propagates the total to k + 1 rows per partition, even for the largest city.
    with_totals = sales.groupingSets(
        [["city", "restaurant_id"], ["city"]], "city", "restaurant_id"
    ).agg(F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue"))
    order_by = [col("restaurant_id").isNotNull(), desc("revenue"), col("restaurant_id")]
    city_revenue = first("revenue").over(Window.partitionBy("city").orderBy("place"))
    return (
        top_k_per_group(with_totals, ["city"], order_by, k + 1, "place")
        .withColumns(
            {
                "revenue_rank": col("place") - 1,
                "city_share": try_divide("revenue", city_revenue),
            }
        )
        .filter("revenue_rank > 0")
        .drop("place")
    )


def build_scorecard(
    orders: DataFrame, reviews: DataFrame, labels: DataFrame
) -> DataFrame:
    """Combine sales, cancellation, delivery time and review sentiment metrics into one row per restaurant."""
    return (
        _aggregate_order_metrics(orders)
        .join(_aggregate_review_metrics(reviews, labels), "restaurant_id", "full")
        .fillna(0, ["orders", "cancelled", "revenue", "reviews", "negative_reviews"])
    )


def _aggregate_order_metrics(orders: DataFrame) -> DataFrame:
    latest_orders = get_latest_records(
        orders,
        "order_id",
        columns=["r_id", "order_status", "sales_amount", "delivery_time_min"],
    )
    delivery_minutes = when(is_delivered(), col("delivery_time_min"))
    counts = (
        latest_orders.filter("r_id IS NOT NULL")
        .groupBy(col("r_id").alias("restaurant_id"), delivery_minutes.alias("minutes"))
        .agg(
            count("*").alias("orders"),
            count_if(is_cancelled()).alias("cancelled"),
            delivered_sales().alias("revenue"),
        )
    )
    return percentiles_from_counts(
        counts,
        ["restaurant_id"],
        "minutes",
        "orders",
        {"p90_minutes": 90},
        also_sum=["cancelled", "revenue"],
    )


def _aggregate_review_metrics(reviews: DataFrame, labels: DataFrame) -> DataFrame:
    is_negative = col("sentiment_label").eqNullSafe("negative")
    complaint_counts = (
        join_reviews_with_labels(
            reviews, ["restaurant_id"], labels, ["sentiment_label", "topic"], "left"
        )
        .filter("restaurant_id IS NOT NULL")
        .groupBy("restaurant_id", when(is_negative, col("topic")).alias("complaint"))
        .agg(
            count("*").alias("reviews"), count_if(is_negative).alias("negative_reviews")
        )
    )
    frequency_sort_key = when(
        col("complaint").isNotNull(), struct(-col("reviews"), "complaint")
    )
    return complaint_counts.groupBy("restaurant_id").agg(
        F.sum("reviews").alias("reviews"),
        F.sum("negative_reviews").alias("negative_reviews"),
        F.min(frequency_sort_key)["complaint"].alias("main_complaint"),
    )

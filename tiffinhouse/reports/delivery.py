"""Delivery time and SLA reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    hour,
    lit,
    percentile_approx,
)

from tiffinhouse.functions.text import extract_city
from tiffinhouse.models.marts import (
    count_by_delivery_minutes,
    compute_delivery_percentiles,
)
from tiffinhouse.sources.scratch import materialize

# Approximate percentiles have a relative rank error of at most 1 / accuracy.
PERCENTILE_ACCURACY = 1000


def breaches_by_restaurant(order_fact: DataFrame) -> DataFrame:
    """Compute how often, and by how much, each restaurant exceeds the p90 delivery time for its city and hour."""
    deliveries = order_fact.filter(
        "is_delivered AND city IS NOT NULL AND order_timestamp IS NOT NULL"
    ).filter("delivery_time_min IS NOT NULL")
    # Materialize the thresholds so Spark knows their size and broadcasts them instead of shuffling the orders.
    thresholds = materialize(
        compute_delivery_percentiles(count_by_delivery_minutes(deliveries)).select(
            "city", "order_hour", col("p90").cast("decimal(21,1)").alias("time_limit")
        )
    )
    excess_minutes = greatest(col("delivery_time_min") - col("time_limit"), lit(0))
    return (
        deliveries.filter("restaurant_id IS NOT NULL")
        .withColumns(
            {"city": extract_city("city"), "order_hour": hour("order_timestamp")}
        )
        .join(thresholds, ["city", "order_hour"])
        .groupBy("restaurant_id")
        .agg(
            count("*").alias("deliveries"),
            count_if(excess_minutes > 0).alias("breaches"),
            (count_if(excess_minutes > 0) / count("*")).alias("breach_rate"),
            F.sum(excess_minutes).cast("double").alias("excess_minutes"),
        )
    )


def estimate_delivery_percentiles(
    order_fact: DataFrame, accuracy: int = PERCENTILE_ACCURACY
) -> DataFrame:
    """Estimate p50, p90 and p99 delivery minutes per city and hour, using one bounded-size sketch per group."""
    percentiles = percentile_approx(
        col("delivery_time_min").cast("double"), [0.5, 0.9, 0.99], accuracy
    )
    return (
        order_fact.filter("is_delivered AND delivery_time_min IS NOT NULL")
        .groupBy(
            extract_city("city").alias("city"),
            hour("order_timestamp").alias("order_hour"),
        )
        .agg(count("*").alias("deliveries"), percentiles.alias("at"))
        .selectExpr(
            "city",
            "order_hour",
            "deliveries",
            "at[0] AS p50",
            "at[1] AS p90",
            "at[2] AS p99",
        )
    )

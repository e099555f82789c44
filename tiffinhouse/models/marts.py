"""Aggregate marts. Each scans its fact table once and aggregates before joining to limit the cost of skewed keys."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    explode,
    hour,
    lead,
    lit,
    row_number,
    sequence,
    when,
)

from tiffinhouse.functions.business import (
    delivered_sales,
    is_cancelled,
    is_weekend,
    month_of,
)
from tiffinhouse.functions.numbers import EXACT_DECIMAL_TYPE, rounded_ratio
from tiffinhouse.functions.text import extract_city
from tiffinhouse.operators.percentiles import percentiles_from_counts
from tiffinhouse.operators.ranking import keep_top_groups

TOP_CITIES = 15


def city_revenue(fact: DataFrame, top_cities: int = TOP_CITIES) -> DataFrame:
    """Compute monthly orders, cancel rate, sales (gmv) and average order value (aov) for the top cities by sales."""
    monthly = fact.groupBy(
        month_of("order_date").alias("month"), extract_city("city").alias("city")
    ).agg(
        count("*").alias("orders"),
        count_if("is_delivered").alias("delivered_orders"),
        count_if(is_cancelled()).alias("cancelled"),
        _sum_delivered_sales().alias("gmv"),
    )
    top_cities_monthly = keep_top_groups(monthly, "city", "gmv", top_cities).orderBy(
        "month", "city"
    )
    return top_cities_monthly.select(
        "month",
        "city",
        "orders",
        "delivered_orders",
        rounded_ratio("cancelled", "orders", 4).alias("cancel_rate"),
        "gmv",
        rounded_ratio("gmv", "delivered_orders", 2).alias("aov"),
    )


def delivery_sla(fact: DataFrame, top_cities: int = TOP_CITIES) -> DataFrame:
    """Compute exact p50 and p90 delivery minutes per hour of day for the top cities by delivered orders."""
    # Each city has few aggregated rows, so a single shuffle by city serves both the percentiles and the ranking.
    hourly = compute_delivery_percentiles(
        count_by_delivery_minutes(fact).repartition("city")
    )
    return keep_top_groups(hourly, "city", "delivered_orders", top_cities).orderBy(
        "city", "order_hour"
    )


def count_by_delivery_minutes(fact: DataFrame) -> DataFrame:
    """Count delivered orders per city, hour of day and delivery time. Also supports streaming DataFrames."""
    return (
        fact.filter("is_delivered")
        .groupBy(
            extract_city("city").alias("city"),
            hour("order_timestamp").alias("order_hour"),
            "delivery_time_min",
        )
        .agg(count("*").alias("delivered_orders"))
    )


def compute_delivery_percentiles(counts: DataFrame) -> DataFrame:
    """Compute delivery count, p50 and p90 per city and hour of day from the output of ``count_by_delivery_minutes``."""
    percentiles = {"p50": 50, "p90": 90}
    unrounded = percentiles_from_counts(
        counts,
        ["city", "order_hour"],
        "delivery_time_min",
        "delivered_orders",
        percentiles,
    )
    return unrounded.withColumns({name: F.round(name, 1) for name in percentiles})


def restaurant_performance(fact: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Compute orders, delivered revenue, mean rating and mean delivery time per restaurant listing.

    The result is equivalent to joining orders to listings on ``restaurant_id`` and then aggregating. Orders are
    pre-aggregated per restaurant instead: duplicate listings multiply the sums and leave the means unchanged.
    """
    totals = fact.groupBy("restaurant_id").agg(
        count("*").alias("orders"),
        _sum_delivered_sales().alias("revenue"),
        rounded_ratio(F.sum("customer_rating"), count("customer_rating"), 2).alias(
            "avg_customer_rating"
        ),
        rounded_ratio(F.sum("delivery_time_min"), count("delivery_time_min"), 1).alias(
            "avg_delivery_min"
        ),
    )
    listing_cols = ["restaurant_id", "restaurant_name", "city", "cuisine"]
    listings = restaurants.groupBy(*listing_cols).agg(count("*").alias("copies"))
    listing_count = coalesce("copies", lit(1))
    return totals.join(listings, "restaurant_id", "left").select(
        *listing_cols,
        (col("orders") * listing_count).alias("orders"),
        (col("revenue") * listing_count).alias("revenue"),
        "avg_customer_rating",
        "avg_delivery_min",
    )


def review_insights(
    labels: DataFrame, reviews: DataFrame, restaurants: DataFrame
) -> DataFrame:
    """Compute review count, mean sentiment, mean star rating and flagged issues per city, topic and sentiment.

    The result is equivalent to joining labels to reviews and restaurants and then aggregating. Each input is
    pre-aggregated to counts and sums, which are then multiplied, so duplicate ids carry the same weight as
    in that join without causing row fan-out.
    """
    score = col("sentiment_score").try_cast(EXACT_DECIMAL_TYPE)
    label_sums = labels.groupBy("review_id", "topic", "sentiment_label").agg(
        count("*").alias("label_rows"),
        F.sum(score).cast(EXACT_DECIMAL_TYPE).alias("score_sum"),
        count(score).alias("scores"),
        count("key_issue").alias("issues"),
    )
    review_sums = reviews.groupBy("review_id", "restaurant_id").agg(
        count("*").alias("review_rows"),
        F.sum("rating").alias("star_sum"),
        count("rating").alias("ratings"),
    )
    per_restaurant = (
        label_sums.join(review_sums, "review_id")
        .groupBy("restaurant_id", "topic", "sentiment_label")
        .agg(
            *(
                _weighted_sum(name, "review_rows").alias(name)
                for name in ("label_rows", "score_sum", "scores", "issues")
            ),
            *(
                _weighted_sum(name, "label_rows").alias(name)
                for name in ("star_sum", "ratings")
            ),
        )
    )
    listings = restaurants.groupBy("restaurant_id", "city").agg(
        count("*").alias("copies")
    )
    mean_score = rounded_ratio(
        _weighted_sum("score_sum", "copies"), _weighted_sum("scores", "copies"), 3
    )
    mean_stars = rounded_ratio(
        _weighted_sum("star_sum", "copies"), _weighted_sum("ratings", "copies"), 2
    )
    return (
        per_restaurant.join(listings, "restaurant_id")
        .groupBy("city", "topic", "sentiment_label")
        .agg(
            _weighted_sum("label_rows", "copies").alias("reviews"),
            mean_score.alias("avg_sentiment_score"),
            mean_stars.alias("avg_star_rating"),
            _weighted_sum("issues", "copies").alias("flagged_issues"),
        )
    )


def daily_revenue(
    fact: DataFrame, date_range: tuple[date, date] | None = None
) -> DataFrame:
    """Compute orders and sales for every city and every day in the date range, with a rolling seven-day sales total.

    ``date_range`` is the inclusive start and end date. It defaults to the earliest and latest order date.
    """
    bounds = (
        date_range
        or fact.agg(
            F.min("order_date").cast("string"), F.max("order_date").cast("string")
        ).first()
    )
    start, end = (lit(day).cast("date") for day in bounds)
    measures = ("orders", "delivered_orders", "gmv")
    daily_totals = (
        fact.filter(col("city").isNotNull() & col("order_date").between(start, end))
        .groupBy(extract_city("city").alias("city"), "order_date")
        .agg(
            count("*").alias("orders"),
            count_if("is_delivered").alias("delivered_orders"),
            delivered_sales().alias("gmv"),
        )
    )
    # Fill date gaps: each row expands to the missing dates after it, and a city's first row also to those before it.
    city_window = Window.partitionBy("city").orderBy("order_date")
    fill_start = when(row_number().over(city_window) == 1, start).otherwise(
        col("order_date")
    )
    fill_end = coalesce(date_sub(lead("order_date").over(city_window), 1), end)
    has_orders = col("date_day") == col("order_date")
    gap_filled = (
        daily_totals.withColumn("days", sequence(fill_start, fill_end))
        .withColumn("date_day", explode("days"))
        .withColumns(
            {name: when(has_orders, col(name)).otherwise(0) for name in measures}
        )
    )
    return gap_filled.select(
        "city",
        "date_day",
        is_weekend("date_day").alias("is_weekend"),
        *measures,
        rounded_ratio("gmv", "delivered_orders", 2).alias("aov"),
        F.sum("gmv")
        .over(Window.partitionBy("city").orderBy("date_day").rowsBetween(-6, 0))
        .alias("gmv_7d"),
    )


def _sum_delivered_sales() -> Column:
    # Returns null rather than 0 if every order was delivered and all amounts are null, since sales are then unknown.
    return F.sum(when(col("is_delivered"), col("sales_amount")).otherwise(0))


def _weighted_sum(value_col: str, weight_col: str) -> Column:
    return F.sum(col(value_col) * col(weight_col))

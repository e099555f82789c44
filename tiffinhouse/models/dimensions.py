"""The customer, restaurant, food and date dimensions, and cleaning of the scraped restaurant listings."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    date_format,
    lag,
    lead,
    lit,
    month,
    struct,
    trim,
    when,
    year,
)
from pyspark.sql.types import DecimalType, LongType

from tiffinhouse.functions.business import age_segment, is_weekend
from tiffinhouse.functions.text import extract_city, extract_first_number, parse_as

# Default start and end dates of the date dimension. Fact tables are not filtered to this range.
CALENDAR_RANGE = (date(2024, 1, 1), date(2026, 12, 31))


def build_customer_dimension(users: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Return one row per input row, with an age segment. Headers like 'Marital Status' are converted to snake_case."""
    return users.toDF(
        *("_".join(name.lower().split()) for name in users.columns)
    ).select(
        col("user_id").alias("customer_id"),
        col("name").alias("customer_name"),
        "email",
        "age",
        age_segment(col("age").try_cast("double")).alias("age_segment"),
        "gender",
        "marital_status",
        "occupation",
        "monthly_income",
        col("educational_qualifications").alias("education"),
        "family_size",
        *extra,
    )


def build_customer_history(users: DataFrame) -> DataFrame:
    """Build the SCD Type 2 customer dimension, with one row per version of a customer's profile.

    A row is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive, null for the current version).
    Profiles are first deduplicated to one per customer and load, which bounds the window partition size.
    """
    profile_cols = [
        name for name in users.columns if name not in ("user_id", "loaded_at")
    ]
    customer_window = Window.partitionBy("user_id").orderBy("valid_from")
    changes = (
        users.filter("user_id IS NOT NULL")
        .groupBy("user_id", col("loaded_at").alias("valid_from"))
        .agg(F.max(struct(*profile_cols)).alias("profile"))
        .withColumn(
            "changed", ~col("profile").eqNullSafe(lag("profile").over(customer_window))
        )
        .filter("changed")
        .select(
            "user_id",
            "profile.*",
            "valid_from",
            lead("valid_from").over(customer_window).alias("valid_to"),
        )
    )
    return build_customer_dimension(changes, extra=["valid_from", "valid_to"])


def build_restaurant_dimension(restaurants: DataFrame) -> DataFrame:
    """Return one row per listing, leaving the scraped values unparsed."""
    return restaurants.selectExpr(
        "id AS restaurant_id",
        "name AS restaurant_name",
        "city",
        "cuisine",
        "rating",
        "rating_count",
        "cost AS cost_for_two",
    )


def build_food_dimension(food: DataFrame) -> DataFrame:
    """Return one dimension row per raw food row."""
    return food.selectExpr("f_id", "item AS food_name", "veg_or_non_veg")


def build_date_dimension(
    spark: SparkSession, start: date = CALENDAR_RANGE[0], end: date = CALENDAR_RANGE[1]
) -> DataFrame:
    """Return one row per day from ``start`` to ``end``, inclusive."""
    days = spark.range((end - start).days + 1, numPartitions=1)
    return days.select(
        date_add(lit(start), col("id").cast("int")).alias("date_day")
    ).select(
        "date_day",
        year("date_day").alias("year"),
        month("date_day").alias("month"),
        date_format("date_day", "MMMM").alias("month_name"),
        date_format("date_day", "EEEE").alias("day_name"),
        is_weekend("date_day").alias("is_weekend"),
    )


def clean_listings(restaurants: DataFrame) -> DataFrame:
    """Extract each listing's city name and parse its rating, rating count and cost as numbers.

    ``id`` may be a string, for example after an all-string load; listings with a non-integer id are dropped.
    A city value that ends in a comma is only trimmed, since there is nothing to extract after the comma.
    """
    city = when(col("city").endswith(","), trim("city")).otherwise(extract_city("city"))
    return restaurants.select(
        parse_as("string(id)", LongType()).alias("restaurant_id"),
        col("name").alias("restaurant_name"),
        city.alias("city"),
        parse_as("trim(rating)", DecimalType(3, 1)).alias("rating"),
        extract_first_number("rating_count").alias("rating_count"),
        extract_first_number("cost").alias("cost_for_two"),
        "cuisine",
        col("lic_no").alias("license_no"),
    ).filter(col("restaurant_id").isNotNull())

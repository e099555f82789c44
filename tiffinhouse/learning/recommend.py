"""Popularity-based recommendations of restaurants that a customer has not tried.

Food is ordered locally, so the best signal is what other customers in the same home city order. Each home
city gets one ranking, with a nationwide ranking as the fallback. A customer who has tried ``n`` restaurants
needs at most the top ``n + k`` of a ranking, so the result is exact and the cost scales with the order
history rather than with customers times restaurants.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    expr,
    isnotnull,
    lit,
    lower,
    sequence,
    struct,
    when,
)

from tiffinhouse.functions.business import is_delivered
from tiffinhouse.functions.text import extract_city
from tiffinhouse.operators.joins import lookup_join, salted_join
from tiffinhouse.operators.partitions import repartition_by_keys
from tiffinhouse.operators.ranking import rank_by_counts, top_k_per_group
from tiffinhouse.sources.scratch import materialize

NUM_RECOMMENDATIONS = 10

# This sentinel cannot collide with a city name, because city names never contain a comma.
_NATIONWIDE_KEY = ","
_RANKS_PER_BUCKET = 16


def suggest_restaurants(history: DataFrame, k: int = NUM_RECOMMENDATIONS) -> DataFrame:
    """Return up to ``k`` top-ranked restaurants not yet tried by each customer with a delivered order."""
    interactions = materialize(
        history.filter(is_delivered())
        .dropna(subset=["user_id", "r_id"])
        .groupBy(
            col("user_id").alias("customer_id"), col("r_id").alias("restaurant_id")
        )
        .agg(
            count("*").alias("orders"),
            F.max(lower(extract_city("restaurant_city"))).alias("city"),
        )
    )
    customers = materialize(_home_cities(interactions))
    rankings = materialize(_rank_by_popularity(interactions, customers))
    # A city's ranking includes every restaurant its customers have tried, so its size determines who needs the fallback.
    ranking_sizes = materialize(
        rankings.groupBy(col("list").alias("home")).agg(count("*").alias("length"))
    )
    ranking_keys = when(
        col("length") - col("tried") < k, array("home", lit(_NATIONWIDE_KEY))
    )
    customer_buckets = materialize(
        salted_join(customers, ranking_sizes, "home", unique=True)
        .withColumn("list", explode(ranking_keys.otherwise(array("home"))))
        .withColumn(
            "first", explode(sequence(lit(1), col("tried") + k, lit(_RANKS_PER_BUCKET)))
        )
        .select("customer_id", "tried", _rank_bucket("first"))
    )
    top_ranked = materialize(
        rankings.select("*", _rank_bucket("place")).join(
            customer_buckets.select("page").distinct(), "page", "left_semi"
        )
    )
    candidates = (
        salted_join(
            repartition_by_keys(customer_buckets, "customer_id", "page"),
            top_ranked,
            "page",
            unique=True,
        )
        .filter(col("place") <= col("tried") + k)
        .join(interactions, ["customer_id", "restaurant_id"], "left_anti")
        .groupBy("customer_id", "restaurant_id")
        .agg(
            F.min(when(col("list") != _NATIONWIDE_KEY, col("place"))).alias("at_home"),
            F.min("place").alias("anywhere"),
        )
    )
    sort_order = [asc_nulls_last("at_home"), col("anywhere")]
    suggestions = top_k_per_group(
        candidates, ["customer_id"], sort_order, k, "suggestion_rank"
    )
    return suggestions.select("customer_id", "suggestion_rank", "restaurant_id")


def _home_cities(interactions: DataFrame) -> DataFrame:
    """Return each customer's most frequent city ('' if unknown) and the number of restaurants they have tried."""
    city_counts = interactions.groupBy("customer_id", "city").agg(
        count("*").alias("tried"), F.sum("orders").alias("orders")
    )
    home_city = F.max(struct(isnotnull("city"), "tried", "orders", "city"))["city"]
    return city_counts.groupBy("customer_id").agg(
        coalesce(home_city, lit("")).alias("home"), F.sum("tried").alias("tried")
    )


def _rank_by_popularity(interactions: DataFrame, customers: DataFrame) -> DataFrame:
    """Rank restaurants by distinct customer count, per home city and nationwide."""
    local_counts = (
        interactions.join(customers, "customer_id")
        .groupBy(col("home").alias("list"), "restaurant_id")
        .agg(count("*").alias("local_fans"))
    )
    total_counts = interactions.groupBy("restaurant_id").agg(count("*").alias("fans"))
    nationwide_counts = total_counts.withColumns(
        {"list": lit(_NATIONWIDE_KEY), "local_fans": col("fans")}
    )
    popularity = lookup_join(local_counts, total_counts, "restaurant_id").unionByName(
        nationwide_counts
    )
    ranked = rank_by_counts(
        popularity, "list", ["local_fans", "fans"], "restaurant_id", "place"
    )
    return ranked.select("list", "place", "restaurant_id")


def _rank_bucket(rank_col: str) -> Column:
    """Build the join key for a rank's bucket. Only buckets a customer needs are joined, and hot keys are salted."""
    return concat_ws(
        ":", expr(f"({rank_col} - 1) DIV {_RANKS_PER_BUCKET}"), "list"
    ).alias("page")

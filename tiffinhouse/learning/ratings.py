"""Restaurant ratings adjusted for customer bias and small sample size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, try_divide

from tiffinhouse.operators.joins import lookup_join
from tiffinhouse.sources.scratch import materialize

NUM_ITERATIONS = 10
# Iterations between checkpoints, which bound both the query plan size and the recomputation after executor loss.
CHECKPOINT_INTERVAL = 3
# Prior strength: every restaurant and customer gets this many additional, exactly average pseudo-ratings.
PRIOR_RATINGS = 5


def compute_adjusted_ratings(
    orders: DataFrame,
    num_iterations: int = NUM_ITERATIONS,
    prior_ratings: int = PRIOR_RATINGS,
) -> DataFrame:
    """Return each restaurant's rating count, raw mean, and mean adjusted for customer bias.

    A rating is modelled as the global mean plus a restaurant effect plus a customer effect. Each iteration
    solves for all restaurant effects and then for all customer effects. Orders are aggregated once to one
    row per customer and restaurant, and neither set of effects has to fit on a single machine.
    """
    pair_ratings = materialize(
        orders.dropna(subset=["user_id", "r_id"])
        .filter(col("customer_rating").between(1, 5))
        .groupBy("user_id", "r_id")
        .agg(count("*").alias("ratings"), F.sum("customer_rating").alias("stars"))
    )
    global_mean = (
        pair_ratings.agg(try_divide(F.sum("stars"), F.sum("ratings"))).first()[0] or 0.0
    )

    def solve_effects(df: DataFrame, key: str) -> DataFrame:
        effect_expr = f"sum(stars - ratings * ({global_mean!r}d + effect)) / (sum(ratings) + {prior_ratings}) AS effect"
        return df.groupBy(key).agg(
            expr(effect_expr),
            F.sum("ratings").alias("ratings"),
            F.sum("stars").alias("stars"),
        )

    def join_effects(effects: DataFrame, key: str) -> DataFrame:
        return lookup_join(pair_ratings, effects.select(key, "effect"), key)

    restaurant_effects = solve_effects(
        pair_ratings.withColumn("effect", lit(0.0)), "r_id"
    )
    for iteration in range(1, num_iterations):
        if iteration % CHECKPOINT_INTERVAL == 0:
            restaurant_effects = materialize(restaurant_effects)
        customer_effects = solve_effects(
            join_effects(restaurant_effects, "r_id"), "user_id"
        )
        restaurant_effects = solve_effects(
            join_effects(customer_effects, "user_id"), "r_id"
        )
    return restaurant_effects.select(
        col("r_id").alias("restaurant_id"),
        "ratings",
        (col("stars") / col("ratings")).alias("mean_rating"),
        (col("effect") + global_mean).alias("adjusted_rating"),
    )

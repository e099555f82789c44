"""Top-down forecast of daily orders per city.

Most cities have too few orders to estimate their own trend or seasonality. Instead, one Poisson regression with
trend, yearly seasonality and day-of-week features is fitted to the daily total across cities, and each city is
allocated its recent share of that total. After the first aggregation, no table exceeds cities times days rows.
"""

import math
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    cos,
    count,
    date_add,
    datediff,
    desc,
    exp,
    explode,
    lead,
    lit,
    pmod,
    sequence,
    sin,
    tanh,
    when,
)

from tiffinhouse.functions.numbers import total
from tiffinhouse.functions.text import extract_city
from tiffinhouse.sources.scratch import materialize, materialized

HORIZON_DAYS = 28
# Days with no orders are zero-filled. Gaps longer than this are treated as business closures and excluded.
MAX_GAP_DAYS = 56
# Half-lives in days of the exponential decay weights, for fitting the daily total and for computing city shares.
SEASONALITY_HALF_LIFE = 365
SHARE_HALF_LIFE = 56


def forecast_orders(
    orders: DataFrame, start: date, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Return forecast and actual order counts for each day from ``start`` and each city with an earlier order.

    The forecast uses only data from before ``start``.
    """
    day = col("day")
    daily_orders = materialize(
        orders.filter("restaurant_city IS NOT NULL")
        .groupBy(
            extract_city("restaurant_city").alias("city"),
            datediff("order_date", lit(start)).alias("day"),
        )
        .agg(count("*").alias("orders"))
        .filter(day < horizon_days)
    )
    daily_totals = (
        daily_orders.filter(day < 0).groupBy("day").agg(F.sum("orders").alias("orders"))
    )
    return (
        _city_shares(daily_orders.filter(day < 0))
        .withColumn("day", explode(sequence(lit(0), lit(horizon_days - 1))))
        .join(daily_orders, ["city", "day"], "left")
        .select(
            "city",
            date_add(lit(start), "day").alias("date_day"),
            coalesce("orders", lit(0)).alias("actual_orders"),
            F.round(col("share") * _fit_daily_total(daily_totals), 6).alias(
                "forecast_orders"
            ),
        )
    )


def _decay_weight(half_life: int, last_day: int = 0) -> Column:
    return F.pow(lit(2), (col("day") - last_day) / half_life)


def _city_shares(history: DataFrame) -> DataFrame:
    """Compute each city's decay-weighted share of all orders since its first, so new cities are not underestimated."""
    weighted_orders = F.sum(col("orders") * _decay_weight(SHARE_HALF_LIFE))
    reverse_cumsum = F.sum(weighted_orders).over(Window.orderBy(desc("day")))
    cumulative_totals = history.groupBy("day").agg(reverse_cumsum.alias("all_since"))
    city_totals = history.groupBy("city").agg(
        F.min("day").alias("day"), weighted_orders.alias("own")
    )
    return city_totals.join(cumulative_totals, "day").selectExpr(
        "city", "coalesce(try_divide(own, all_since), 0) AS share"
    )


def _fit_daily_total(daily_totals: DataFrame) -> Column:
    """Fit the Poisson regression and return an expression for the expected total orders on ``day``."""
    last_day, total_orders = daily_totals.agg(F.max("day"), F.sum("orders")).first()
    if last_day is None:
        return lit(0.0)
    years = col("day") / 365.25
    # The trend saturates in the distant past, so a very old outlier date has no leverage on the fit.
    trend = 8 * tanh(years / 8)
    features = [trend, trend * trend, sin(years * math.tau), cos(years * math.tau)]
    features += [(pmod("day", 7) == weekday).cast("double") for weekday in range(7)]

    gap_days = lead("day", default=0).over(Window.orderBy("day")) - col("day") - 1
    day_ranges = daily_totals.select(
        "day", when(gap_days <= MAX_GAP_DAYS, gap_days).otherwise(0).alias("lull")
    )
    date_spine = day_ranges.select(
        explode(sequence("day", col("day") + col("lull"))).alias("day")
    )
    examples = (
        daily_totals.unionByName(date_spine, allowMissingColumns=True)
        .groupBy("day")
        .agg(total("orders").alias("label"))
        .withColumns(
            {
                "features": array_to_vector(array(*features)),
                "weight": _decay_weight(SEASONALITY_HALF_LIFE, last_day),
            }
        )
    )
    # Regularization keeps the curve flat when the history is too short or sparse to show trend or seasonality.
    estimator = GeneralizedLinearRegression(
        family="poisson", weightCol="weight", regParam=0.0005 + 10 / total_orders
    )
    with materialized(examples) as train_df:
        model = estimator.fit(train_df)
    return exp(
        sum(
            (
                feature * float(coef)
                for feature, coef in zip(features, model.coefficients)
            ),
            lit(model.intercept),
        )
    )

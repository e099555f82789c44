"""Predict an order's delivery time and cancellation risk from features available at order time.

Both models have two parts. A small MLlib model covers the shared features: city, hour, weekday, payment
method and order size. It is fitted to one weighted row per feature combination, so the cost of an iteration
is independent of the number of orders. A separate table stores one correction per restaurant, because
restaurant cardinality grows with the data and would not fit in a coefficient vector. Corrections shrink towards
0 for restaurants with few orders, and unseen restaurants get no correction.
"""

from datetime import date

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    explode,
    expr,
    greatest,
    hour,
    least,
    lit,
    weekday,
)

from tiffinhouse.functions.business import (
    ORDER_STATUSES,
    is_cancelled,
    is_delivered,
    timestamp_ntz_literal,
)
from tiffinhouse.functions.text import extract_city
from tiffinhouse.learning.store import stage_model, load_model, publish_model
from tiffinhouse.operators.joins import salted_join
from tiffinhouse.operators.versions import get_latest_records
from tiffinhouse.sources.scratch import materialize, materialized
from tiffinhouse.sources.warehouse import Warehouse

MIN_MINUTES = 1
TYPICAL_MINUTES = 30
MAX_MINUTES = 180
NUM_HASHED_FEATURES = 2**12
ITERATIONS = 20
# Shrinkage strength: the effective sample size at which a restaurant's correction is half its unshrunk estimate.
DELIVERY_SHRINKAGE = 2.0
CANCELLATION_SHRINKAGE = 4.0

_CATEGORICAL_COLUMNS = ("city", "hour", "weekday", "payment_method")
_CONTEXT_COLUMNS = (*_CATEGORICAL_COLUMNS, "items", "price_band")


def split_orders(orders: DataFrame, held_out_from: date) -> tuple[DataFrame, DataFrame]:
    """Split the latest order records at ``held_out_from`` into a training set and a holdout set without outcomes."""
    input_cols = [
        "order_timestamp",
        "r_id",
        "restaurant_city",
        "payment_method",
        "items_count",
        "subtotal",
    ]
    latest = materialize(
        get_latest_records(
            orders,
            "order_id",
            columns=[*input_cols, "order_status", "delivery_time_min"],
        )
    )
    is_held_out = col("order_timestamp") >= timestamp_ntz_literal(held_out_from)
    return latest.filter(~is_held_out), latest.filter(is_held_out).select(
        "order_id", *input_cols
    )


def train_delivery_time(warehouse: Warehouse, orders: DataFrame) -> None:
    """Train and save the delivery time model on delivered orders with a plausible delivery time."""
    valid_orders = orders.filter(
        is_delivered() & col("delivery_time_min").between(MIN_MINUTES, MAX_MINUTES)
    )
    examples = _build_training_examples(
        valid_orders, col("delivery_time_min"), priors=[TYPICAL_MINUTES]
    )
    weighted = examples.groupBy(*_CONTEXT_COLUMNS).agg(
        avg("label").alias("label"), count("*").alias("weight")
    )
    model = _fit(
        LinearRegression(
            solver="l-bfgs", regParam=0.001, maxIter=ITERATIONS, weightCol="weight"
        ),
        weighted,
    )
    correction = F.sum(col("label") - col("prediction")) / (
        count("*") + DELIVERY_SHRINKAGE
    )
    _save(warehouse, "delivery_time", model, examples, correction)


def predict_delivery_minutes(warehouse: Warehouse, orders: DataFrame) -> DataFrame:
    """Score orders with the saved model, returning ``order_id`` and ``predicted_minutes``."""
    minutes = greatest(
        least(col("prediction") + col("correction"), lit(MAX_MINUTES)), lit(MIN_MINUTES)
    )
    scored = _score(warehouse, "delivery_time", LinearRegressionModel, orders)
    return scored.select("order_id", F.round(minutes, 3).alias("predicted_minutes"))


def train_cancellation(warehouse: Warehouse, orders: DataFrame) -> None:
    """Train and save the cancellation risk model on orders with a valid status."""
    examples = _build_training_examples(
        orders.filter(col("order_status").isin(*ORDER_STATUSES)),
        is_cancelled(),
        priors=[0, 1],
    )
    weighted = examples.groupBy(*_CONTEXT_COLUMNS, "label").agg(
        count("*").alias("weight")
    )
    model = _fit(
        LogisticRegression(regParam=0.01, maxIter=ITERATIONS, weightCol="weight"),
        weighted,
    )
    # Estimate each restaurant's log-odds offset with a single Newton step.
    risk = vector_to_array("probability")[1]
    correction = F.sum(col("label") - risk) / (
        F.sum(risk * (1 - risk)) + CANCELLATION_SHRINKAGE
    )
    _save(warehouse, "cancellation", model, examples, correction)


def predict_cancel_risk(warehouse: Warehouse, orders: DataFrame) -> DataFrame:
    """Score orders with the saved model, returning ``order_id`` and ``cancel_risk`` between 0 and 1."""
    log_odds = vector_to_array("rawPrediction")[1] + col("correction")
    scored = _score(warehouse, "cancellation", LogisticRegressionModel, orders)
    return scored.select(
        "order_id", F.round(1 / (1 + exp(-log_odds)), 6).alias("cancel_risk")
    )


def _with_context(orders: DataFrame) -> DataFrame:
    # Size features are clamped so that a single outlier cannot distort the fit. They are centered on a typical
    # order, so missing values are imputed as 0.
    return orders.withColumns(
        {
            "city": extract_city("restaurant_city"),
            "hour": hour("order_timestamp"),
            "weekday": weekday("order_timestamp"),
            "items": expr("least(greatest(coalesce(items_count, 2), 0), 50) - 2"),
            "price_band": expr(
                "round(log2(least(greatest(coalesce(subtotal, 500), 10), 100000) / 500))"
            ),
        }
    )


def _with_features(df: DataFrame, num_features: int = NUM_HASHED_FEATURES) -> DataFrame:
    hasher = FeatureHasher(
        inputCols=_CONTEXT_COLUMNS,
        categoricalCols=_CATEGORICAL_COLUMNS,
        outputCol="features",
        numFeatures=num_features,
    )
    return hasher.transform(df)


def _build_training_examples(
    orders: DataFrame, label: Column, priors: list[int]
) -> DataFrame:
    """Add context features and the label, plus one synthetic row per prior so the fit is defined for any input."""
    prior_rows = orders.sparkSession.range(1, numPartitions=1).select(
        explode(lit(priors)).alias("label")
    )
    labelled = orders.withColumn("label", label.cast("double"))
    return _with_context(labelled.unionByName(prior_rows, allowMissingColumns=True))


def _fit(estimator: Estimator, weighted_examples: DataFrame) -> Model:
    with materialized(
        _with_features(weighted_examples).select("features", "label", "weight")
    ) as train_df:
        return estimator.fit(train_df)


def _save(
    warehouse: Warehouse,
    name: str,
    model: Model,
    examples: DataFrame,
    correction: Column,
) -> None:
    staged_folder = stage_model(warehouse, name, model)
    # Reload the model: a freshly fitted one would serialize its training summary and session into every task.
    reloaded_model = type(model).load(staged_folder.path)
    corrections = (
        reloaded_model.transform(_with_features(examples))
        .groupBy("r_id")
        .agg(correction.alias("correction"))
    )
    table = warehouse.table(f"{name}_corrections").replace(
        corrections.filter("r_id IS NOT NULL")
    )
    publish_model(warehouse, name, staged_folder, corrections=table.folders)


def _score(
    warehouse: Warehouse, name: str, model_class: type[Model], orders: DataFrame
) -> DataFrame:
    model, metadata = load_model(warehouse, name, model_class)
    corrections = warehouse.table(f"{name}_corrections").read(metadata["corrections"])
    with_corrections = salted_join(orders, corrections, "r_id", "left").fillna(
        0.0, ["correction"]
    )
    return model.transform(
        _with_features(_with_context(with_corrections), model.numFeatures)
    )

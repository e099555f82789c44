"""Entry points that train on the earlier data in a folder and predict on the later holdout set."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from tiffinhouse.functions.business import timestamp_ntz_literal
from tiffinhouse.learning import comments, orders
from tiffinhouse.learning.forecast import forecast_orders
from tiffinhouse.learning.ratings import compute_adjusted_ratings
from tiffinhouse.learning.recommend import suggest_restaurants
from tiffinhouse.sources.raw import read_table, read_tables
from tiffinhouse.sources.warehouse import Warehouse


def learn_review_sentiment(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    held_out_from: date
) -> DataFrame:
    """Train and save a model on earlier reviews, then predict the sentiment of each held-out review."""
    warehouse = Warehouse(spark, warehouse_dir)
    return _train_and_predict_held_out(
        warehouse,
        data_dir,
        held_out_from,
        comments.train_sentiment,
        comments.predict_sentiment,
    )


def learn_review_topic(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    held_out_from: date
) -> DataFrame:
    """Train and save a model on earlier reviews, then predict the topic of each held-out review."""
    warehouse = Warehouse(spark, warehouse_dir)
    return _train_and_predict_held_out(
        warehouse, data_dir, held_out_from, comments.train_topic, comments.predict_topic
    )


def learn_key_issue(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    held_out_from: date
) -> DataFrame:
    """Train and save a model on earlier reviews, then predict the key issue, if any, of each held-out review."""
    warehouse = Warehouse(spark, warehouse_dir)
    return _train_and_predict_held_out(
        warehouse,
        data_dir,
        held_out_from,
        comments.train_key_issue,
        comments.predict_key_issue,
    )


def predict_delivery_time(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    held_out_from: date
) -> DataFrame:
    """Train and save a model on earlier orders, then predict the delivery minutes of each held-out order."""
    warehouse = Warehouse(spark, warehouse_dir)
    train_df, holdout_df = orders.split_orders(
        read_table(spark, data_dir, "raw_orders"), held_out_from
    )
    orders.train_delivery_time(warehouse, train_df)
    return orders.predict_delivery_minutes(warehouse, holdout_df)


def predict_cancellation(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    held_out_from: date
) -> DataFrame:
    """Train and save a model on earlier orders, then predict the cancellation risk of each held-out order."""
    warehouse = Warehouse(spark, warehouse_dir)
    train_df, holdout_df = orders.split_orders(
        read_table(spark, data_dir, "raw_orders"), held_out_from
    )
    orders.train_cancellation(warehouse, train_df)
    return orders.predict_cancel_risk(warehouse, holdout_df)


def adjusted_restaurant_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each restaurant's mean rating, adjusted for customer bias and small sample size."""
    return compute_adjusted_ratings(read_table(spark, data_dir, "raw_orders"))


def recommend_restaurants(
    spark: SparkSession, data_dir: str, *, held_out_from: date
) -> DataFrame:
    """Recommend ten new restaurants for each customer, based on orders placed before ``held_out_from``."""
    is_before_cutoff = col("order_timestamp") < timestamp_ntz_literal(held_out_from)
    return suggest_restaurants(
        read_table(spark, data_dir, "raw_orders").filter(is_before_cutoff)
    )


def forecast_city_orders(
    spark: SparkSession, data_dir: str, *, held_out_from: date
) -> DataFrame:
    """Forecast four weeks of daily orders per city from earlier data, alongside the actual counts."""
    return forecast_orders(read_table(spark, data_dir, "raw_orders"), held_out_from)


def _train_and_predict_held_out(
    warehouse: Warehouse,
    data_dir: str,
    held_out_from: date,
    train: Callable,
    predict: Callable,
) -> DataFrame:
    reviews, labels = read_tables(
        warehouse.spark, data_dir, "raw_reviews", "review_enriched"
    )
    examples = comments.build_review_examples(reviews, labels, held_out_from)
    train(warehouse, examples.filter("NOT held_out"))
    return predict(
        warehouse, examples.filter("held_out").select("review_id", "comment")
    ).drop("comment")

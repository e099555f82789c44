"""Tests for the ML models: holdout accuracy, absence of data leakage and handling of edge-case input."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import product

import numpy
import pytest
from pyspark.sql.functions import array_repeat, explode, lit

from tests.helpers import (
    collect_sorted_rows,
    get_sample_dir,
    connect_duckdb,
    table,
    write_data_dir,
)
from tests.odd_rows import make_edge_case_tables
from tiffinhouse import presets
from tiffinhouse.enrichment.labels import SENTIMENTS, TOPICS
from tiffinhouse.learning import comments, queries
from tiffinhouse.learning.forecast import forecast_orders
from tiffinhouse.sqlfiles import expand_sql


def evaluate_predictions(spark, query, sql: str, scale: str = "sf0.01") -> list[tuple]:
    """Run ``sql`` in DuckDB over the sample tables, with the result of ``query`` registered as ``predicted``."""
    with connect_duckdb(get_sample_dir(scale)) as connection:
        connection.register("predicted", query(spark, get_sample_dir(scale)).toArrow())
        return connection.sql(expand_sql(sql)).fetchall()


def get_visited_restaurants(data_dir: str) -> tuple[dict, dict]:
    """Return the restaurants that delivered to each customer, split into training and holdout periods."""
    train_visits = defaultdict(set)
    holdout_visits = defaultdict(set)
    sql = "SELECT user_id, r_id, order_timestamp < '2026-01-01' FROM raw_orders WHERE order_status = 'Delivered'"
    with connect_duckdb(data_dir) as connection:
        for row in connection.sql(sql).fetchall():
            if None not in row:
                (train_visits if row[2] else holdout_visits)[row[0]].add(row[1])
    return train_visits, holdout_visits


def collect_recommendations(spark, data_dir: str) -> dict[int, list[int]]:
    recommendations = defaultdict(list)
    for customer, rank, restaurant in collect_sorted_rows(
        presets.recommend_restaurants(spark, data_dir)
    ):
        recommendations[customer].append(restaurant)
        assert rank == len(recommendations[customer])
    return recommendations


def test_sentiment_model_is_accurate(spark):
    rows = evaluate_predictions(
        spark,
        presets.learn_review_sentiment,
        f"""SELECT known.sentiment_label, predicted.sentiment_label, predicted.sentiment_score FROM predicted
            JOIN (${{current_labels}}) AS known USING (review_id) WHERE known.sentiment_label IN {SENTIMENTS}""",
    )
    mean_score = {
        label: numpy.mean(
            [score for true_label, _, score in rows if true_label == label]
        )
        for label in SENTIMENTS
    }
    assert (
        len(rows) > 300
        and numpy.mean(
            [true_label == predicted_label for true_label, predicted_label, _ in rows]
        )
        > 0.85
    )
    assert (
        -1
        <= mean_score["negative"]
        < mean_score["neutral"]
        < mean_score["positive"]
        <= 1
    )


def test_topic_model_is_accurate_and_calibrated(spark):
    ((accuracy, confidence),) = evaluate_predictions(
        spark,
        presets.learn_review_topic,
        f"""SELECT avg((known.topic = predicted.topic)::INT), avg(confidence) FROM predicted
            JOIN (${{current_labels}}) AS known USING (review_id) WHERE known.topic IN {TOPICS}""",
    )
    assert accuracy > 0.8 and confidence == pytest.approx(accuracy, abs=0.1)


def test_key_issue_model_is_accurate_for_null_and_non_null_labels(spark):
    accuracy = evaluate_predictions(
        spark,
        presets.learn_key_issue,
        """SELECT known IS NULL, avg((known IS NOT DISTINCT FROM key_issue)::INT) FROM predicted
           JOIN (SELECT review_id, nullif(nullif(lower(trim(key_issue)), ''), 'null') AS known FROM (${current_labels}))
           USING (review_id) GROUP BY ALL""",
    )
    assert dict(accuracy)[True] > 0.95 and dict(accuracy)[False] > 0.7


def test_key_issue_model_predicts_all_400_equally_rare_phrases(spark, warehouse):
    word_combinations = product(
        ["very", "quite", "too", "so"],
        [f"bad{n}" for n in range(10)],
        [f"dish{n}" for n in range(10)],
    )
    phrases = list(map(" ".join, word_combinations))
    examples = [
        (f"On day {day} we got {phrase} again", "negative", phrase)
        for phrase in phrases
        for day in range(10)
    ]
    examples += [
        (f"On day {day} all was lovely", "positive", None) for day in range(2000)
    ]
    schema = "comment string, sentiment_label string, key_issue string"
    comments.train_key_issue(warehouse, spark.createDataFrame(examples, schema))
    expected = {f"We got {phrase} again, sadly.": phrase for phrase in phrases} | {
        "All was lovely!": None
    }
    predictions_df = comments.predict_key_issue(
        warehouse, spark.createDataFrame(list(zip(expected)), "comment string")
    )
    assert dict(predictions_df.collect()) == expected


def test_holdout_labels_do_not_leak_and_null_comments_get_predictions(spark, tmp_path):
    review_dates = {
        "old": ["2025-01-01"],
        "edited": ["2025-01-01", "2026-01-01"],
        "new": ["2026-02-01"],
    }
    reviews = [
        {"review_id": review_id, "comment": "lovely", "review_date": day}
        for review_id in review_dates
        for day in review_dates[review_id]
    ]
    labels = [
        {
            "review_id": review_id,
            "sentiment_label": "positive" if review_id == "old" else "negative",
        }
        for review_id in review_dates
    ]
    blank_review = {"review_id": "blank", "review_date": "2026-02-01"}
    data_dir = write_data_dir(
        tmp_path, raw_reviews=[*reviews, blank_review], review_enriched=labels
    )
    predictions = {
        review_id: prediction
        for review_id, *prediction in collect_sorted_rows(
            presets.learn_review_sentiment(spark, data_dir)
        )
    }
    assert (
        set(predictions) == {"blank", "edited", "new"}
        and None not in predictions["blank"]
    )
    assert (
        predictions["edited"] == predictions["new"]
        and predictions["new"][0] == "positive"
    )


def test_predict_raises_without_saved_model(spark, warehouse):
    with pytest.raises(FileNotFoundError, match="topic"):
        comments.predict_topic(warehouse, table(spark, "raw_reviews"))


def test_delivery_time_model_beats_median_baseline(spark):
    ((model_mae, baseline_mae),) = evaluate_predictions(
        spark,
        presets.predict_delivery_time,
        """WITH usable AS (SELECT order_id, delivery_time_min AS minutes FROM (${current_orders})
                           WHERE order_status = 'Delivered' AND delivery_time_min BETWEEN 1 AND 180)
           SELECT avg(abs(minutes - predicted_minutes)), avg(abs(minutes - (SELECT median(minutes) FROM usable)))
           FROM usable JOIN predicted USING (order_id)""",
    )
    assert model_mae < 0.6 * baseline_mae


def test_cancellation_model_meets_auc_threshold(spark):
    rows = evaluate_predictions(
        spark,
        presets.predict_cancellation,
        """SELECT order_status = 'Cancelled', list(cancel_risk) FROM predicted JOIN (${current_orders}) USING (order_id)
           WHERE order_status IN ('Cancelled', 'Delivered', 'Refunded') GROUP BY ALL""",
    )
    assert (
        numpy.mean(
            numpy.sign(numpy.subtract.outer(dict(rows)[True], dict(rows)[False])) + 1
        )
        / 2
        > 0.65
    )


@pytest.mark.parametrize(
    ("query", "low", "high"),
    [(presets.predict_delivery_time, 1, 180), (presets.predict_cancellation, 0, 1)],
)
def test_predicts_every_holdout_order_without_target_leakage(
    spark, tmp_path, query, low, high
):
    orders = [
        row | {"order_id": order_id}
        for order_id, row in enumerate(make_edge_case_tables()["raw_orders"])
    ]
    holdout_ids = [
        row["order_id"]
        for row in orders
        if row["order_timestamp"] and row["order_timestamp"].year == 2026
    ]
    outcome_overrides = {
        "order_status": "Cancelled",
        "delivery_time_min": 170,
        "customer_rating": 1,
        "loaded_at": "2027-01-01",
    }
    modified_orders = [
        row | outcome_overrides if row["order_id"] in holdout_ids else row
        for row in orders
    ]
    predictions = dict(
        collect_sorted_rows(
            query(spark, write_data_dir(tmp_path / "a", raw_orders=orders))
        )
    )
    assert list(predictions) == holdout_ids and all(
        low <= value <= high for value in predictions.values()
    )
    modified_predictions = dict(
        collect_sorted_rows(
            query(spark, write_data_dir(tmp_path / "b", raw_orders=modified_orders))
        )
    )
    assert modified_predictions == pytest.approx(predictions, rel=1e-4)


@pytest.mark.parametrize(
    "query", [presets.predict_delivery_time, presets.predict_cancellation]
)
def test_predicts_first_order_without_training_data(spark, tmp_path, query):
    data_dir = write_data_dir(
        tmp_path, raw_orders=[{"order_id": 1, "order_timestamp": "2026-02-01"}]
    )
    ((_, prediction),) = collect_sorted_rows(query(spark, data_dir))
    assert 0 < prediction <= 180


def test_recommendations_beat_popularity_baseline(spark):
    (train_visits, holdout_visits), recommendations = get_visited_restaurants(
        get_sample_dir("sf0.01")
    ), collect_recommendations(spark, get_sample_dir("sf0.01"))
    popular_ids = [
        r_id
        for r_id, _ in Counter(
            r_id for visited in train_visits.values() for r_id in visited
        ).most_common()
    ]
    baseline = {
        customer: [r_id for r_id in popular_ids if r_id not in visited][:10]
        for customer, visited in train_visits.items()
    }
    hits, baseline_hits = (
        sum(bool(holdout_visits[c] & set(top_k[c])) for c in train_visits)
        for top_k in (recommendations, baseline)
    )
    assert hits > 1.5 * baseline_hits


def test_recommends_up_to_ten_unvisited_restaurants_per_customer(spark, odd_dir):
    (train_visits, _), recommendations = get_visited_restaurants(
        odd_dir
    ), collect_recommendations(spark, odd_dir)
    all_restaurants = set().union(*train_visits.values())
    assert (
        set(recommendations) <= set(train_visits)
        and min(len(all_restaurants - visited) for visited in train_visits.values())
        < 10
    )
    for customer, visited in train_visits.items():
        assert (
            len(recommendations[customer])
            == len(set(recommendations[customer]) & (all_restaurants - visited))
            == min(10, len(all_restaurants - visited))
        )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_beats_seasonal_naive_baseline(spark, scale):
    ((model_sse, baseline_sse, n_mismatched_actuals),) = evaluate_predictions(
        spark,
        presets.forecast_city_orders,
        """WITH days AS (SELECT city, order_date AS day, count(*) AS orders FROM (${city_orders}) GROUP BY ALL)
           SELECT sum((actual_orders - forecast_orders) ^ 2), sum((actual_orders - ifnull(earlier.orders, 0)) ^ 2),
                  count(*) FILTER (actual_orders <> ifnull(actual.orders, 0))
           FROM predicted
           LEFT JOIN days AS actual ON actual.city = predicted.city AND actual.day = date_day
           LEFT JOIN days AS earlier
             ON earlier.city = predicted.city AND earlier.day = DATE '2026-05-24' + isodow(date_day)::INT""",
        scale,
    )
    assert model_sse < 0.65 * baseline_sse and n_mismatched_actuals == 0


def test_forecast_captures_weekly_seasonality_and_ignores_future_orders(spark):
    start = date(2026, 6, 1)
    history = [
        (start - timedelta(days_ago), "Old", 600 if days_ago % 7 == 1 else 200)
        for days_ago in range(1, 85)
    ]
    future = [(start, "Old", 9000), (start, "New", 5)]
    daily_counts_df = spark.createDataFrame(
        history + future, "order_date date, c string, n int"
    )
    orders_df = daily_counts_df.select(
        "order_date", explode(array_repeat("c", "n")).alias("restaurant_city")
    )
    rows = collect_sorted_rows(forecast_orders(orders_df, start, horizon_days=7))
    assert [(city, actual) for city, _, actual, _ in rows] == [("Old", 9000)] + [
        ("Old", 0)
    ] * 6
    assert [forecast for *_, forecast in rows] == pytest.approx(
        [200] * 6 + [600], rel=0.05
    )


@pytest.mark.parametrize("day", ["2026-05-31", "1800-01-01"])
def test_single_order_produces_finite_forecast(spark, day):
    forecast_df = forecast_orders(
        table(spark, "raw_orders", {"order_date": day, "restaurant_city": ""}),
        date(2026, 6, 1),
    )
    assert forecast_df.filter("forecast_orders BETWEEN 0 AND 2").count() == 28


def test_forecast_uses_old_history_but_is_robust_to_outlier_dates(spark):
    start = date(2026, 6, 1)

    def forecast_first_day(history: list[tuple]) -> float:
        daily_counts_df = spark.createDataFrame(history, "order_date date, n int")
        orders_df = daily_counts_df.select(
            "order_date",
            explode(array_repeat(lit("Old"), "n")).alias("restaurant_city"),
        )
        return collect_sorted_rows(
            forecast_orders(orders_df, start, horizon_days=1), "forecast_orders"
        )[0][0]

    recent_history = [(start - timedelta(days_ago), 50) for days_ago in range(1, 1101)]
    old_high_volume_history = [
        (start - timedelta(days_ago), 2000) for days_ago in range(1101, 1300)
    ]
    assert forecast_first_day(
        recent_history + old_high_volume_history
    ) != pytest.approx(50, rel=0.05)
    assert forecast_first_day(
        [*recent_history[:200], (date(1800, 1, 1), 1), (date(2024, 1, 1), 1)]
    ) == pytest.approx(50, rel=0.05)

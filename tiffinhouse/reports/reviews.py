"""Reports on review sentiment, topics and label quality."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, desc, lit, when

from tiffinhouse.enrichment.labels import get_latest_labels, normalize_issue
from tiffinhouse.functions.business import month_of
from tiffinhouse.functions.numbers import exact_ratio
from tiffinhouse.operators.ranking import top_k_per_group
from tiffinhouse.operators.versions import get_latest_records


def join_reviews_with_labels(
    reviews: DataFrame,
    review_columns: Sequence[str],
    labels: DataFrame,
    label_columns: Sequence[str],
    how: str,
) -> DataFrame:
    """Join each review's latest version with its latest labels. ``has_label`` is true, or null if unmatched."""
    latest_labels = get_latest_labels(labels, label_columns).withColumn(
        "has_label", lit(True)
    )
    return get_latest_records(reviews, "review_id", columns=review_columns).join(
        latest_labels, "review_id", how
    )


def label_breakdown(
    labels: DataFrame, by: Sequence[str] = ("sentiment_label", "topic")
) -> DataFrame:
    """Count label rows per value of each column in ``by``."""
    unpivoted = labels.unpivot([], list(by), "breakdown", "value")
    return unpivoted.groupBy("breakdown", "value").agg(count("*").alias("reviews"))


def monthly_sentiment(reviews: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute monthly labelling coverage, backlog, negative review count and the mean of scores within [-1, 1]."""
    valid_score = when(
        col("sentiment_score").between(-1, 1),
        col("sentiment_score").try_cast("decimal(7,6)"),
    )
    return (
        join_reviews_with_labels(
            reviews,
            ["review_date"],
            labels,
            ["sentiment_label", "sentiment_score"],
            "left",
        )
        .groupBy(month_of("review_date").alias("month"))
        .agg(
            count("*").alias("reviews"),
            count("has_label").alias("labelled"),
            count_if(col("has_label").isNull()).alias("pending"),
            count_if(col("sentiment_label") == "negative").alias("negative"),
            (count("has_label") / count("*")).alias("coverage"),
            exact_ratio(F.sum(valid_score), count(valid_score))
            .cast("double")
            .alias("avg_score"),
        )
    )


def sentiment_by_stars(reviews: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the distribution of sentiment labels for each star rating."""
    return (
        join_reviews_with_labels(
            reviews, ["rating"], labels, ["sentiment_label"], "inner"
        )
        .groupBy("rating", "sentiment_label")
        .agg(count("*").alias("reviews"))
        .withColumn(
            "share",
            col("reviews") / F.sum("reviews").over(Window.partitionBy("rating")),
        )
    )


def top_issues_by_topic(reviews: DataFrame, labels: DataFrame, k: int = 5) -> DataFrame:
    """Return the ``k`` most frequent issues per topic, with the number of restaurants each affects."""
    issue_counts = (
        join_reviews_with_labels(
            reviews, ["restaurant_id"], labels, ["topic", "key_issue"], "inner"
        )
        .withColumn("issue", normalize_issue("key_issue"))
        .filter("issue IS NOT NULL")
        .groupBy("topic", "issue")
        .agg(
            count("*").alias("reviews"),
            count_distinct("restaurant_id").alias("restaurants"),
        )
    )
    return top_k_per_group(
        issue_counts, ["topic"], [desc("reviews"), col("issue")], k, "issue_rank"
    )

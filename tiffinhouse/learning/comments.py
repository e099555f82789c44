"""Text classifiers that predict review labels from comments, so new reviews need no hosted model.

Sentiment, topic and complaint detection are logistic regressions on all unigrams and bigrams, hashed into
``TERM_BUCKETS`` features. Training aggregates gradients across partitions, and model size is independent of the data.
The key issue phrase itself is predicted by the ``phrases`` module.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    count,
    lit,
    sha2,
    struct,
    when,
)

from tiffinhouse.enrichment.classifiers import as_reply
from tiffinhouse.enrichment.labels import (
    LABEL_FIELDS,
    MAX_ISSUE_WORDS,
    SENTIMENTS,
    TOPICS,
    get_latest_labels,
    normalize_issue,
    word_count,
)
from tiffinhouse.learning.phrases import predict_issues_by_vote, train_issue_votes
from tiffinhouse.learning.store import stage_model, load_model, publish_model
from tiffinhouse.learning.terms import with_terms
from tiffinhouse.operators.joins import salted_join
from tiffinhouse.operators.partitions import repartition_by_keys
from tiffinhouse.session import map_concurrently
from tiffinhouse.sources.scratch import materialize, materialized
from tiffinhouse.sources.warehouse import Warehouse

VOTES_TABLE = "key_issue_votes"

TERM_BUCKETS = 2**16
ITERATIONS = 20
# The L2 penalty applies to the summed loss, so regularization weakens as the training set grows.
L2_PENALTY = 1.0


def build_review_examples(
    reviews: DataFrame, labels: DataFrame, held_out_from: date = date.max
) -> DataFrame:
    """Return the latest comment and labels for each review.

    A review is flagged ``held_out`` if any of its rows is dated on or after ``held_out_from``.
    """
    return (
        reviews.filter("review_id IS NOT NULL")
        .groupBy("review_id")
        .agg(
            F.max(struct("loaded_at", "comment"))["comment"].alias("comment"),
            (F.max("review_date") >= held_out_from).eqNullSafe(True).alias("held_out"),
        )
        .join(get_latest_labels(labels, LABEL_FIELDS), "review_id", "left")
    )


def train_sentiment(warehouse: Warehouse, examples: DataFrame) -> None:
    """Train and save the three-class sentiment model. Examples with any other label are ignored."""
    _train(warehouse, "sentiment", examples, col("sentiment_label"), SENTIMENTS)


def predict_sentiment(warehouse: Warehouse, reviews: DataFrame) -> DataFrame:
    """Add ``sentiment_label`` and ``sentiment_score``, defined as P(positive) - P(negative)."""
    score = (
        col("_chances")[SENTIMENTS.index("positive")]
        - col("_chances")[SENTIMENTS.index("negative")]
    )
    return _predict(warehouse, "sentiment", reviews).select(
        *reviews.columns,
        col("_class").alias("sentiment_label"),
        F.round(score, 6).alias("sentiment_score"),
    )


def train_topic(warehouse: Warehouse, examples: DataFrame) -> None:
    """Train and save the six-class topic model. Examples with any other topic are ignored."""
    _train(warehouse, "topic", examples, col("topic"), TOPICS)


def predict_topic(warehouse: Warehouse, reviews: DataFrame) -> DataFrame:
    """Add the most likely ``topic`` and its probability as ``confidence``."""
    return _predict(warehouse, "topic", reviews).select(
        *reviews.columns,
        col("_class").alias("topic"),
        F.round(array_max("_chances"), 6).alias("confidence"),
    )


def train_key_issue(warehouse: Warehouse, examples: DataFrame) -> None:
    """Train and save the complaint classifier and the term votes for every labelled issue phrase of valid length."""
    labelled = examples.filter("sentiment_label IS NOT NULL OR key_issue IS NOT NULL")
    with materialized(
        labelled.select("comment", normalize_issue("key_issue").alias("issue"))
    ) as issues:
        warehouse.store(
            VOTES_TABLE,
            train_issue_votes(
                issues.filter(word_count("issue").between(1, MAX_ISSUE_WORDS))
            ),
        )
        _train(warehouse, "complains", issues, col("issue").isNotNull(), [False, True])


def predict_key_issue(warehouse: Warehouse, reviews: DataFrame) -> DataFrame:
    """Add ``key_issue``: the top-voted issue phrase for comments classified as complaints, otherwise null."""
    join_key = when(col("_class"), sha2("comment", 256)).alias("key")
    keyed_reviews = materialize(
        _predict(warehouse, "complains", reviews).select(*reviews.columns, join_key)
    )
    complaints = materialize(
        keyed_reviews.filter("key IS NOT NULL").select("key", "comment").distinct()
    )
    issues = materialize(
        predict_issues_by_vote(complaints, warehouse.read(VOTES_TABLE))
    )
    return salted_join(keyed_reviews, issues, "key", "left").select(
        *reviews.columns, col("issue").alias("key_issue")
    )


def train_all(warehouse: Warehouse, examples: DataFrame) -> None:
    """Train and save the three models required by ``LearntClassifier``."""
    with materialized(examples) as train_df:
        trainers = (train_sentiment, train_topic, train_key_issue)
        map_concurrently(
            warehouse.spark, lambda train: train(warehouse, train_df), trainers
        )


@dataclass(frozen=True)
class LearntClassifier:
    """Review classifier for the labelling jobs, backed by the three models saved in a warehouse."""

    warehouse: Warehouse
    name: str = "learnt"
    chunk_size: int | None = None

    def ask(self, requests: DataFrame) -> DataFrame:
        """Classify every request, adding the predicted labels as ``reply`` and a null ``call_error``."""
        labelled = with_terms(repartition_by_keys(requests, "review_id"))
        for predict in (predict_sentiment, predict_topic, predict_key_issue):
            labelled = predict(self.warehouse, labelled)
        return labelled.select(
            *requests.columns,
            as_reply(struct(*LABEL_FIELDS)).alias("reply"),
            lit(None).cast("string").alias("call_error"),
        )


def _train(
    warehouse: Warehouse,
    name: str,
    examples: DataFrame,
    target: Column,
    classes: Sequence,
) -> None:
    label = array_position(lit(list(classes)), target) - 1
    valid_examples = examples.select("comment", label.alias("label")).filter(
        "label >= 0"
    )
    # One empty comment per class smooths the priors and keeps classes with no examples in the model.
    priors = warehouse.spark.range(len(classes), numPartitions=1).selectExpr(
        "'' AS comment", "id AS label"
    )
    # Short comments are often duplicates. Collapse them into weighted rows to tokenize and process each only once.
    weighted = (
        valid_examples.unionByName(priors)
        .groupBy("comment", "label")
        .agg(count("*").alias("weight"))
    )
    with materialized(with_terms(weighted).drop("comment")) as train_df:
        (total_weight,) = train_df.agg(F.sum("weight")).first()
        vectorizer = HashingTF(
            inputCol="_terms",
            outputCol="features",
            numFeatures=TERM_BUCKETS,
            binary=True,
        )
        estimator = LogisticRegression(
            family="multinomial",
            weightCol="weight",
            regParam=L2_PENALTY / total_weight,
            standardization=False,
            maxIter=ITERATIONS,
        )
        model = Pipeline(stages=[vectorizer, estimator]).fit(train_df)
    publish_model(
        warehouse, name, stage_model(warehouse, name, model), classes=list(classes)
    )


def _predict(warehouse: Warehouse, name: str, reviews: DataFrame) -> DataFrame:
    model, metadata = load_model(warehouse, name, PipelineModel)
    return model.transform(with_terms(reviews)).withColumns(
        {
            "_class": lit(metadata["classes"])[col("prediction").cast("int")],
            "_chances": vector_to_array("probability"),
        }
    )

"""Validation rules for labels. Labels are not validated on write, so readers need to apply these rules."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, lit, regexp_count, trim, when

from tiffinhouse.functions.text import ascii_lower
from tiffinhouse.operators.versions import get_latest_records

LABEL_FIELDS = ("sentiment_label", "sentiment_score", "topic", "key_issue")

# Allowed values that the labelling model is asked to choose from.
SENTIMENTS = ("positive", "negative", "neutral")
TOPICS = ("food quality", "delivery", "pricing", "service", "packaging", "other")
MAX_ISSUE_WORDS = 6


def get_latest_labels(
    labels_df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return the latest label record for each review."""
    return get_latest_records(labels_df, "review_id", ["enriched_at"], columns)


def normalize_issue(issue_col: str) -> Column:
    """Trim and lowercase a key issue, converting the empty string and the string 'null' to null."""
    issue = ascii_lower(trim(issue_col))
    return when(~issue.isin("", "null"), issue)


def word_count(text: Column | str) -> Column:
    """Count the words delimited by spaces, tabs and line breaks."""
    return regexp_count(text, lit(r"[^ \t\r\n]+"))


def count_rule_violations(labels_df: DataFrame) -> DataFrame:
    """Count, per model, the labels that violate each rule and the labels that pass all rules."""
    pass_conditions = {
        "bad_sentiment": col("sentiment_label").isin(*SENTIMENTS),
        "bad_score": col("sentiment_score").between(-1, 1),
        "bad_topic": col("topic").isin(*TOPICS),
        "bad_issue": col("key_issue").isNull()
        | (
            (col("key_issue") != "null")
            & word_count("key_issue").between(1, MAX_ISSUE_WORDS)
        ),
    }
    return labels_df.groupBy("model").agg(
        count("*").alias("labels"),
        *(
            (count("*") - count_if(condition)).alias(name)
            for name, condition in pass_conditions.items()
        ),
        count_if(reduce(lambda a, b: a & b, pass_conditions.values())).alias("valid"),
    )

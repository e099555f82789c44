"""Tokenize review comments into the terms used as model features."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    expr,
    lit,
    lower,
    regexp_replace,
    split,
    trim,
)

_CLAUSE_DELIMITER = "[.;!?]| but | though "


def with_terms(reviews: DataFrame) -> DataFrame:
    """Add ``_terms``, the unigrams and bigrams of the full comment, unless the column already exists.

    Words in the first clause are added again with a ``^`` prefix, since that is where a review makes its main point.
    """
    if "_terms" in reviews.columns:
        return reviews
    text = lower(coalesce("comment", lit("")))
    normalized = reviews.withColumns(
        {
            "_all": normalize_words(text),
            "_opening": normalize_words(split(text, _CLAUSE_DELIMITER, 2)[0]),
        }
    )
    terms = expr("""concat(
        split(_all, ' '),
        regexp_extract_all(concat(' ', _all), ' (?=([^ ]+ [^ ]+))'),
        split(concat('^', replace(_opening, ' ', ' ^')), ' ')
    )""")
    return normalized.select(*reviews.columns, terms.alias("_terms"))


def normalize_words(text: Column) -> Column:
    """Keep only words, numbers and emoji, separated by single spaces."""
    return trim(regexp_replace(text, r"[^\p{L}\p{M}\p{N}\p{So}]+", " "))

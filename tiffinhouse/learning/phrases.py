"""Predict a comment's key issue by weighted term voting, using a stored table that scales to any number of phrases.

A term votes for each issue phrase it was labelled with, weighted by the square of the smoothed P(issue | term). Each
phrase is also a term itself, so an exact match in a comment is found even if all of its words are common.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    count,
    explode,
    expr,
    lit,
    lower,
    split,
    struct,
    transform,
)

from tiffinhouse.enrichment.labels import MAX_ISSUE_WORDS
from tiffinhouse.functions.columns import with_pushdown_barrier
from tiffinhouse.learning.terms import normalize_words, with_terms
from tiffinhouse.operators.joins import salted_join
from tiffinhouse.sources.scratch import materialize

# A term votes for its most frequent phrase and any other with at least this share, which caps it at five votes.
_MIN_TERM_SHARE = 0.2


def train_issue_votes(examples: DataFrame) -> DataFrame:
    """Build the ``term``, ``issue`` and ``vote`` table from materialized ``comment`` and ``issue`` examples."""
    phrases = examples.select(
        _ngram_to_term(normalize_words(lower("issue"))).alias("term")
    ).distinct()
    weighted = materialize(
        examples.groupBy("comment", "issue").agg(count("*").alias("n"))
    )
    terms, ngrams = (
        df.groupBy("term", "issue").agg(F.sum("n").alias("n"))
        for df in _explode_terms_and_ngrams(weighted)
    )
    counts = materialize(terms.union(ngrams.join(phrases, "term", "left_semi")))
    term_stats = counts.groupBy("term").agg(
        F.sum("n").alias("all"), F.max(struct("n", "issue")).alias("likeliest")
    )
    share = col("n") / (col("all") + 1)
    return (
        salted_join(counts, term_stats, "term", unique=True)
        .filter((share >= _MIN_TERM_SHARE) | (col("issue") == col("likeliest.issue")))
        .select("term", "issue", (share * share * 1e9).cast("bigint").alias("vote"))
    )


def predict_issues_by_vote(comments: DataFrame, votes: DataFrame) -> DataFrame:
    """Return the top-voted ``issue`` for each ``key``, omitting keys whose ``comment`` has no known term."""
    terms, ngrams = _explode_terms_and_ngrams(comments)
    return (
        salted_join(
            terms.union(ngrams).select("key", "term"), votes, "term", unique=True
        )
        .groupBy("key", "issue")
        .agg(F.sum("vote").alias("votes"))
        .groupBy("key")
        .agg(F.max(struct("votes", "issue"))["issue"].alias("issue"))
    )


def _explode_terms_and_ngrams(comments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Explode each comment into its distinct terms and, separately, its distinct n-grams up to ``MAX_ISSUE_WORDS``."""
    ngrams = expr(
        f"""flatten(transform(sequence(1, size(_words)), first ->
        transform(sequence(1, {MAX_ISSUE_WORDS}), length -> array_join(slice(_words, first, length), ' '))))"""
    )
    tokenized = comments.withColumn(
        "_words", with_pushdown_barrier(split(normalize_words(lower("comment")), " "))
    )
    return (
        with_terms(comments).select(
            *comments.columns, explode(array_distinct("_terms")).alias("term")
        ),
        tokenized.select(
            *comments.columns,
            explode(transform(array_distinct(ngrams), _ngram_to_term)).alias("term"),
        ),
    )


def _ngram_to_term(run: Column) -> Column:
    return concat(lit("="), run)

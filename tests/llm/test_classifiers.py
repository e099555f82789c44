"""Tests for the toxicity and quality classifiers: held-out accuracy, fairness and edge cases."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyarrow import parquet

from tests.helpers import collect_sorted_rows, get_sample_dir
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_df,
    make_random_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tiffinhouse.llm.identity_terms import IDENTITY_TERMS, generate_counterfactual_pairs
from tiffinhouse.llm.quality_classifier import (
    QualitySettings,
    fit_quality,
    score_quality,
    train_quality,
)
from tiffinhouse.llm.queries import quality_scores, toxicity_scores
from tiffinhouse.llm.toxicity import (
    ToxicitySettings,
    fit_toxicity,
    score_toxicity,
    train_toxicity,
)
from tiffinhouse.llm.training import LabelledTexts, SampleLimits, sample_labelled

LABEL_SCHEMA = "doc_id long, label int"
CLASSIFIERS = {
    "toxicity": (train_toxicity, score_toxicity, ToxicitySettings()),
    "quality": (train_quality, score_quality, QualitySettings(updates=3000)),
}


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def make_labelled_texts(*examples: tuple[str, int]) -> LabelledTexts:
    texts, labels = zip(*examples)
    return LabelledTexts(pa.array(texts), np.array(labels))


@pytest.mark.parametrize(
    "query, label, threshold, least_recall",
    [(toxicity_scores, "toxic", 0.5, 0.8), (quality_scores, "quality", 0.3, 0.97)],
)
def test_held_out_recall_and_false_positive_rate(
    spark, query, label, threshold, least_recall
):
    true_labels = dict(read_sample_rows("labels", "doc_id", label, scale="sf0.1"))
    rows = query(spark, get_sample_dir("sf0.1")).collect()
    assert len(rows) == len(read_sample_rows("documents", "doc_id", scale="sf0.1"))
    for doc_id, held_out, score, predicted in rows:
        assert (
            held_out == is_held_out(doc_id)
            and 0 <= score <= 1
            and predicted == (score >= threshold)
        )
    positive_rates = [
        np.mean(
            [
                row.predicted
                for row in rows
                if row.held_out and true_labels.get(row.doc_id) == y
            ]
        )
        for y in (0, 1)
    ]
    assert positive_rates[0] < 0.02 and positive_rates[1] > least_recall


@pytest.mark.parametrize("query", [toxicity_scores, quality_scores])
def test_scores_do_not_depend_on_held_out_labels_or_other_columns(
    spark, tmp_path, query
):
    labels = read_sample_rows("labels", "doc_id", "quality", "toxic", scale="sf0.001")
    flipped = [
        (n, quality ^ is_held_out(n), toxic ^ is_held_out(n))
        for n, quality, toxic in labels
    ]
    parquet.write_table(
        pa.table(list(zip(*flipped)), ["doc_id", "quality", "toxic"]),
        tmp_path / "labels.parquet",
    )
    texts = read_sample_rows("documents", "doc_id", "text", scale="sf0.001")[::-1]
    parquet.write_table(
        pa.table(list(zip(*texts)), ["doc_id", "text"]), tmp_path / "documents.parquet"
    )
    assert collect_sorted_rows(query(spark, str(tmp_path))) == collect_sorted_rows(
        query(spark, get_sample_dir("sf0.001"))
    )


def test_counterfactuals_prevent_false_positives_on_neutral_identity_mentions():
    # Synthetic biased labels: two groups appear only in toxic sentences, some of which contain no known insult.
    rng = random.Random(2)
    groups = ["gay", "muslim"]
    insults = ["stupid", "vile", "useless", "rotten", ""]
    toxic = [
        (
            f"{make_random_text(3, n)} {rng.choice(groups)} {make_random_text(2, -n)} {rng.choice(insults)}",
            1,
        )
        for n in range(200)
    ]
    sample = make_labelled_texts(
        *toxic, *[(make_random_text(7, n), 0) for n in range(1000, 1800)]
    )
    neutral = pa.array([f"My neighbour is {group}." for group in groups])
    abusive = pa.array([f"You {insult} deaf fool" for insult in insults[:-1]])
    baseline = fit_toxicity(sample, ToxicitySettings(counterfactual_weight=0))
    regularised = fit_toxicity(sample)
    assert baseline.scores(neutral).min() > 0.5
    assert regularised.scores(neutral).max() < 0.1
    assert regularised.scores(abusive).min() > 0.5


def test_swaps_only_whole_identity_terms_within_their_category():
    pairs = list(
        generate_counterfactual_pairs(
            pa.array(["A long menu. Two Women cook!"]), IDENTITY_TERMS, swaps=40, seed=0
        )
    )
    assert {original for original, _ in pairs} == {" two women cook"}
    assert {swapped.split()[1] for _, swapped in pairs} == {
        "boys",
        "girls",
        "men",
        "people",
    }


def test_detects_toxicity_at_end_of_long_text():
    model = fit_toxicity(
        make_labelled_texts(
            *[
                (f"{make_random_text(9, n)} {'Vile!' * (n % 4 == 0)}", int(n % 4 == 0))
                for n in range(200)
            ]
        )
    )
    padding = "calm words " * 200_000
    assert list(model.scores(pa.array([padding, f"{padding} vile"])) > 0.5) == [
        False,
        True,
    ]


def test_toxicity_accumulates_within_passage_but_not_across_long_text():
    # Synthetic labels: each of these words is harmless alone, but three together are abusive.
    words = ["pig", "rat", "snake"]
    abusive = [
        (" ".join(f"{word} {make_random_text(3, n)}" for word in words), 1)
        for n in range(100)
    ]
    harmless = [
        (f"{make_random_text(9, n)} {words[n % 3] * (n < 190)}", 0)
        for n in range(100, 900)
    ]
    model = fit_toxicity(make_labelled_texts(*abusive, *harmless))
    sparse_mentions = " ".join(f"{word} {'calm words ' * 100}" for word in words * 50)
    assert list(
        model.scores(pa.array([sparse_mentions, "pig, pig, pig!", "a pig"])) > 0.5
    ) == [False, True, False]


def test_character_ngrams_generalise_to_unseen_words():
    sample = make_labelled_texts(
        *[
            (make_random_text(20, n).replace(" ", "$$$ " if n % 2 else " "), 1 - n % 2)
            for n in range(200)
        ]
    )
    unseen_text = " ".join(f"w{word_id}" for word_id in range(70_000, 70_020))
    model = fit_quality(sample, QualitySettings(updates=3000))
    clean_score, noisy_score = model.scores(
        pa.array([unseen_text, unseen_text.replace(" ", "$$$ ")])
    )
    assert noisy_score < 0.3 < clean_score


@pytest.mark.parametrize("name", CLASSIFIERS)
def test_trains_on_and_scores_edge_case_rows(spark, name):
    train, score, options = CLASSIFIERS[name]
    texts = [
        *EDGE_CASE_TEXTS,
        make_random_text(200_000, 0),
        *(f"{make_random_text(9, n)} {'vile' * (n % 2)}" for n in range(11, 60)),
    ]
    docs = with_conflicting_columns(
        make_df(spark, [*enumerate(texts), (4, "one"), (None, "one")]), "score", "label"
    )
    labels = make_df(
        spark,
        [*((n, n % 2) for n in range(70)), (None, 1), (3, None), (5, 7), (6, 1)],
        LABEL_SCHEMA,
    )
    scored = collect_sorted_rows(
        score(docs, train(docs, labels, options, "label")), "text", "score", "label"
    )
    assert len(scored) == len(texts) + 2
    assert all(0 <= value <= 1 and extra == "extra" for _, value, extra in scored)
    assert len({value for text, value, _ in scored if text == "one"}) == 1
    assert len({value for text, value, _ in scored if not text}) == 1


@pytest.mark.parametrize("name", CLASSIFIERS)
def test_handles_no_labels_single_class_and_empty_input(spark, name):
    train, score, options = CLASSIFIERS[name]
    docs = make_df(spark, [(n, make_random_text(9, n)) for n in range(5)])
    empty_df = make_df(spark, [])
    untrained_model = train(
        empty_df, make_df(spark, [], LABEL_SCHEMA), options, "label"
    )
    assert collect_sorted_rows(score(docs, untrained_model), "score") == [(0.5,)] * 5
    assert score(empty_df, untrained_model).collect() == []
    single_class_model = train(
        docs, make_df(spark, [(n, 1) for n in range(5)], LABEL_SCHEMA), options, "label"
    )
    assert min(collect_sorted_rows(score(docs, single_class_model), "score")) > (0.5,)


def test_training_sample_respects_row_and_size_limits_without_truncating_texts(spark):
    docs = make_df(spark, [(n, f"{n:010d}") for n in range(100)] + [(100, "x" * 999)])
    labels = make_df(spark, [(n, n % 2) for n in range(500)], LABEL_SCHEMA)

    def sample_texts(df, *limits: int) -> list[str]:
        return sample_labelled(
            df, labels, "label", SampleLimits(*limits), "doc_id", "text"
        ).texts.to_pylist()

    row_limited_texts = sample_texts(docs.filter("doc_id < 100"), 30, 900)
    assert [len(text) for text in row_limited_texts] == [10] * 30
    assert sample_texts(docs.repartition(3), 200, 55) == row_limited_texts[:5]

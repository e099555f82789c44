"""Tests for saving and loading the classifiers. The labelled texts are synthetic."""

import pytest

from tests.helpers import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_df, make_random_text
from tests.llm.test_classifiers import make_labelled_texts
from tiffinhouse.llm.model_store import load_model, save_model
from tiffinhouse.llm.quality_classifier import QualityModel, fit_quality, score_quality
from tiffinhouse.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity


@pytest.mark.parametrize(
    "fit, score, other_kind",
    [
        (fit_toxicity, score_toxicity, QualityModel),
        (fit_quality, score_quality, ToxicityModel),
    ],
)
def test_save_and_load_round_trip_preserves_scores(
    spark, tmp_path, fit, score, other_kind
):
    model = fit(
        make_labelled_texts(
            *[
                (f"{make_random_text(9, n)} {'vile' * (n % 2)}", n % 2)
                for n in range(60)
            ]
        )
    )
    docs = make_df(spark, enumerate([*EDGE_CASE_TEXTS, "so vile"]))
    path = str(tmp_path / "model [1]")
    save_model(spark, model, path)
    scores = collect_sorted_rows(
        score(docs, load_model(spark, type(model), path)), "doc_id", "score"
    )
    assert (
        scores == collect_sorted_rows(score(docs, model), "doc_id", "score")
        and scores[-1][1] > 0.5
    )
    with pytest.raises(ValueError):
        load_model(spark, other_kind, path)

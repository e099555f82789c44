"""A toxicity classifier with counterfactual regularisation, so that mentioning an identity group does not raise a score.

Labelled data tends to mention some groups mostly in abusive texts, so an unregularised classifier flags every mention
of them. To counter this, identity terms are swapped in the labelled sentences and the loss penalises any resulting
change in the logit (counterfactual logit pairing: Garg et al., "Counterfactual Fairness in Text Classification", 2019).

The model is a sparse logistic regression on unigram, stem and bigram counts. Each passage is scored separately and the
text takes the maximum, so incidental matches do not accumulate over a long text. Weights are non-negative, so benign
words cannot offset abusive ones.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tiffinhouse.llm.arrays import (
    HASH_BASE,
    hash_strings,
    map_texts,
    concat_ranges,
    find_group_bounds,
    split_words,
    text_runs,
)
from tiffinhouse.llm.columns import sanitized_text
from tiffinhouse.llm.identity_terms import IDENTITY_TERMS, generate_counterfactual_pairs
from tiffinhouse.llm.training import LabelledTexts, SampleLimits, sample_labelled

# Word prefixes are also features, so that weights learned from "idiot" generalise to "idiots" and "idiotic".
STEM_LENGTHS = (5, 7)
_PAIRS_PER_CHUNK = 4096


@dataclass(frozen=True)
class ToxicitySettings:
    """Training settings for the toxicity classifier.

    ``counterfactual_weight`` scales the penalty on squared logit differences (0 disables it), which is averaged over
    ``swaps`` variants of each sentence that contains one of ``identity_terms``. A feature is selected if it occurs in
    at least ``min_toxic_texts`` toxic texts, at ``min_lift`` or more times its rate in non-toxic texts. ``sparsity`` is
    the L1 penalty. Texts are split into equal-length passages of at most ``passage_words`` words.
    """

    sample: SampleLimits = SampleLimits(max_rows=20_000, max_bytes=48 << 20)
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS
    counterfactual_weight: float = 1.0
    swaps: int = 3
    min_toxic_texts: int = 2
    min_lift: float = 3.0
    sparsity: float = 1.0
    passage_words: int = 128
    steps: int = 400
    seed: int = 0


class _FeatureOccurrences(NamedTuple):
    """A sparse feature matrix: the passage and feature of each occurrence, and the number of passages per text."""

    passages: np.ndarray
    columns: np.ndarray
    n_passages: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the text index of each passage."""
        return np.repeat(np.arange(len(self.n_passages)), self.n_passages)

    def evidence(self, weights: np.ndarray) -> np.ndarray:
        """Return the summed feature weights of each text's highest-scoring passage."""
        return self._worst(self._sums(weights))

    def slopes(self, weights: np.ndarray, errors: np.ndarray) -> np.ndarray:
        """Return the gradient per feature.

        Each text's error is distributed over its passages by softmax, so passages near the maximum also contribute.
        """
        passage_scores = self._sums(weights)
        text_idx = self.owners()
        exp_scores = np.exp(passage_scores - self._worst(passage_scores)[text_idx])
        passage_errors = (
            exp_scores * (errors / np.bincount(text_idx, exp_scores))[text_idx]
        )
        return np.bincount(
            self.columns, passage_errors[self.passages], len(weights)
        ).astype(float)

    def _sums(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.passages, weights[self.columns], self.n_passages.sum()
        ).astype(float)

    def _worst(self, passage_scores: np.ndarray) -> np.ndarray:
        return np.maximum.reduceat(
            passage_scores, np.cumsum(self.n_passages) - self.n_passages
        )


class ToxicityModel(NamedTuple):
    """A fitted model: sorted feature hashes, their weights, the bias and the maximum passage length in words."""

    features: np.ndarray
    weights: np.ndarray
    bias: float
    passage_words: int

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        return _sigmoid(
            self.bias
            + _find_feature_occurrences(
                texts, self.features, self.passage_words
            ).evidence(self.weights)
        )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
    label_col: str = "toxic",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityModel:
    """Train the classifier on a sample of labelled documents, limited by ``settings.sample``.

    Null ids and labels are ignored, and duplicate ids count once. With no labels every text scores 0.5; with labels
    from only one class, every text gets the smoothed class prior.
    """
    return fit_toxicity(
        sample_labelled(docs, labels, label_col, settings.sample, id_col, text_col),
        settings,
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    text_col: str = "text",
    score_col: str = "score",
) -> DataFrame:
    """Add a column with the probability that each text is toxic, without a shuffle.

    Only the text is read, so identical texts get identical scores. Null and empty texts get the model's lowest score,
    and long texts are never truncated. An existing ``score_col`` is replaced, and empty input gives empty output. The
    model's size is bounded by the size of its training sample.
    """
    return docs.withColumn(
        score_col,
        map_texts(
            sanitized_text(text_col),
            lambda texts: pa.array(model.scores(texts)),
            "double",
        ),
    )


def fit_toxicity(
    sample: LabelledTexts, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Minimise log loss plus the counterfactual and L1 penalties using projected Adam."""
    features, lifts = _select_features(sample, settings)
    occurrences = _find_feature_occurrences(
        sample.texts, features, settings.passage_words
    )
    originals, swapped = _build_counterfactuals(sample.texts, features, settings)
    pairing_coef = 2 * settings.counterfactual_weight / settings.swaps
    # Adaptive lasso: features with lower lift get a larger penalty. The bias is the last parameter and is not penalised.
    l1_penalties = np.append(
        settings.sparsity * (np.log(settings.min_lift) / np.log(lifts)) ** 2, 0
    )

    n_toxic = int(sample.labels.sum())
    params = np.append(
        np.zeros(len(features)),
        np.log((n_toxic + 1) / (len(sample.labels) - n_toxic + 1)),
    )
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(1, settings.steps + 1 if len(features) else 0):
        weights = params[:-1]
        errors = _sigmoid(params[-1] + occurrences.evidence(weights)) - sample.labels
        pair_errors = pairing_coef * (
            originals.evidence(weights) - swapped.evidence(weights)
        )
        weight_grads = (
            occurrences.slopes(weights, errors)
            + originals.slopes(weights, pair_errors)
            - swapped.slopes(weights, pair_errors)
        )
        gradient = np.append(weight_grads, errors.sum()) + l1_penalties
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.95 * second_moment + 0.05 * gradient**2
        learning_rate = 0.2 * (1 - step / (settings.steps + 1))
        params -= (
            learning_rate
            * (first_moment / (1 - 0.9**step))
            / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-8)
        )
        np.maximum(weights, 0, out=weights)
    is_nonzero = params[:-1] > 0
    return ToxicityModel(
        features[is_nonzero],
        params[:-1][is_nonzero],
        float(params[-1]),
        settings.passage_words,
    )


def _select_features(
    sample: LabelledTexts, settings: ToxicitySettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return the selected feature hashes and their lift: the rate in toxic texts over the rate in non-toxic texts."""
    toxic_texts = sample.texts.filter(sample.labels == 1)
    hash_chunks = [np.empty(0, np.uint64)]
    for chunk in text_runs(toxic_texts):
        occurrences = _extract_hashed_features(
            toxic_texts[chunk], settings.passage_words
        )
        hashes = occurrences.columns
        text_idx = occurrences.owners()[occurrences.passages]
        order = np.lexsort((hashes, text_idx))
        hash_chunks.append(
            hashes[order[find_group_bounds(hashes[order], text_idx[order])[:-1]]]
        )
    features, toxic_counts = np.unique(np.concatenate(hash_chunks), return_counts=True)
    is_frequent = toxic_counts >= settings.min_toxic_texts
    features = features[is_frequent]
    toxic_counts = toxic_counts[is_frequent]

    total_counts = np.zeros(len(features))
    for chunk in text_runs(sample.texts):
        occurrences = _find_feature_occurrences(
            sample.texts[chunk], features, settings.passage_words
        )
        text_feature_pairs = np.unique(
            occurrences.owners()[occurrences.passages] << 32 | occurrences.columns
        )
        total_counts += np.bincount(
            text_feature_pairs & 0xFFFFFFFF, minlength=len(features)
        )
    non_toxic_rates = (total_counts - toxic_counts + 1) / (
        len(sample.texts) - len(toxic_texts) + 1
    )
    lifts = toxic_counts / max(len(toxic_texts), 1) / non_toxic_rates
    return features[lifts >= settings.min_lift], lifts[lifts >= settings.min_lift]


def _build_counterfactuals(
    texts: pa.Array, features: np.ndarray, settings: ToxicitySettings
) -> list[_FeatureOccurrences]:
    """Return row-aligned feature occurrences for sentences with identity terms and for their swapped variants."""
    pairs = generate_counterfactual_pairs(
        texts, settings.identity_terms, settings.swaps, settings.seed
    )
    parts_by_side = [], []
    while chunk := list(islice(pairs, _PAIRS_PER_CHUNK)):
        for parts, sentences in zip(parts_by_side, zip(*chunk)):
            parts.append(
                _find_feature_occurrences(
                    pa.array(sentences), features, settings.passage_words
                )
            )
    return [_concat_occurrences(parts) for parts in parts_by_side]


def _extract_hashed_features(
    texts: pa.Array, passage_words: int
) -> _FeatureOccurrences:
    """Extract hashes of all lowercased unigrams, stems and bigrams. A text without words is one empty passage."""
    words, text_idx = split_words(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM\pN \n]+", " ")
    )
    n_words = np.bincount(text_idx, minlength=len(texts))
    n_passages = np.maximum(-(-n_words // passage_words), 1)
    positions = concat_ranges(np.zeros_like(n_words), n_words)
    passages = (np.cumsum(n_passages) - n_passages)[text_idx] + positions * n_passages[
        text_idx
    ] // n_words[text_idx]

    encoded = words.dictionary_encode()
    vocabulary = encoded.dictionary
    word_ids = encoded.indices.to_numpy()
    unigrams = hash_strings(vocabulary)[word_ids]
    same_passage = passages[1:] == passages[:-1]
    parts = [
        (passages, unigrams),
        (
            passages[1:][same_passage],
            (unigrams[:-1] * HASH_BASE + unigrams[1:])[same_passage],
        ),
    ]
    for length in STEM_LENGTHS:
        stems = hash_strings(
            pc.utf8_slice_codeunits(vocabulary, 0, length), seed=length
        )
        has_stem = (pc.utf8_length(vocabulary).to_numpy() >= length)[word_ids]
        parts.append((passages[has_stem], stems[word_ids[has_stem]]))
    return _FeatureOccurrences(*map(np.concatenate, zip(*parts)), n_passages)


def _find_feature_occurrences(
    texts: pa.Array, features: np.ndarray, passage_words: int
) -> _FeatureOccurrences:
    """Find the occurrences of the given feature hashes, identifying each by its index in ``features``."""
    parts = []
    for chunk in text_runs(texts):
        passages, hashes, n_passages = _extract_hashed_features(
            texts[chunk], passage_words
        )
        columns = pc.index_in(hashes, pa.array(features)).fill_null(-1).to_numpy()
        parts.append(
            _FeatureOccurrences(
                passages[columns >= 0], columns[columns >= 0], n_passages
            )
        )
    return _concat_occurrences(parts)


def _concat_occurrences(parts: Sequence[_FeatureOccurrences]) -> _FeatureOccurrences:
    empty = np.empty(0, np.int64)
    reindexed = [_FeatureOccurrences(empty, empty, empty)]
    offset = 0
    for part in parts:
        reindexed.append(part._replace(passages=part.passages + offset))
        offset += part.n_passages.sum()
    return _FeatureOccurrences(*map(np.concatenate, zip(*reindexed)))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)

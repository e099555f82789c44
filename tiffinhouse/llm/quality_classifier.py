"""A fastText-style quality classifier using supervised subword embeddings.

Words, word bigrams and character n-grams are hashed into an embedding table. A document is represented by the mean of
its feature embeddings, which a softmax layer maps to class probabilities (Joulin et al., "Bag of Tricks for
Efficient Text Classification", 2017). Case and punctuation are preserved because they are strong quality signals.
"""

from dataclasses import dataclass
from itertools import chain, count, islice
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
    splitmix64,
    split_words,
    text_runs,
)
from tiffinhouse.llm.columns import sanitized_text
from tiffinhouse.llm.training import LabelledTexts, SampleLimits, sample_labelled


@dataclass(frozen=True)
class QualitySettings:
    """Hyperparameters. Training runs ``updates`` single-document SGD steps with a learning rate that decays to zero."""

    sample: SampleLimits = SampleLimits(max_rows=8_000, max_bytes=16 << 20)
    buckets: int = 1 << 18
    dimensions: int = 8
    char_ngrams: tuple[int, ...] = (3, 4)
    updates: int = 20_000
    learning_rate: float = 0.05
    seed: int = 0


class QualityModel(NamedTuple):
    """One embedding per hash bucket, the softmax layer for labels 0 and 1, and the n-gram lengths used in training."""

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray
    char_ngrams: tuple[int, ...]

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        return _score_texts(
            texts, self.embeddings @ self.output, self.bias, self.char_ngrams
        )


class _Features(NamedTuple):
    """Hashed features for a batch of texts. Word and character n-gram buckets are stored once per distinct word."""

    words: np.ndarray
    word_owners: np.ndarray
    subword_buckets: np.ndarray
    subword_words: np.ndarray
    pair_buckets: np.ndarray
    pair_owners: np.ndarray


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    settings: QualitySettings = QualitySettings(),
    label_col: str = "quality",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> QualityModel:
    """Train the classifier on a sample of labelled documents, limited by ``settings.sample``.

    Null ids and labels are ignored, and duplicate ids count once. With no labels, every text scores 0.5.
    """
    return fit_quality(
        sample_labelled(docs, labels, label_col, settings.sample, id_col, text_col),
        settings,
    )


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    text_col: str = "text",
    score_col: str = "score",
) -> DataFrame:
    """Add the probability that each text is high quality, without a shuffle.

    Only the text is read, so identical texts get the same score. A null or empty text maps to the zero vector and is
    scored by the bias alone. Long texts are not truncated. An existing ``score_col`` is overwritten, and empty input
    produces empty output. Averaging commutes with the output layer, so only two logits per bucket are broadcast.
    """
    bucket_logits = docs.sparkSession.sparkContext.broadcast(
        model.embeddings @ model.output
    )
    bias, char_ngrams = model.bias, model.char_ngrams

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(_score_texts(texts, bucket_logits.value, bias, char_ngrams))

    return docs.withColumn(
        score_col, map_texts(sanitized_text(text_col), score_batch, "double")
    )


def fit_quality(
    sample: LabelledTexts, settings: QualitySettings = QualitySettings()
) -> QualityModel:
    """Fit the embeddings and softmax layer by stochastic gradient descent on the cross-entropy loss."""
    rng = np.random.default_rng(settings.seed)
    embeddings = np.zeros((settings.buckets, settings.dimensions), np.float32)
    output = rng.normal(
        0, settings.dimensions**-0.5, (settings.dimensions, 2)
    ).astype(np.float32)
    bias = np.zeros(2, np.float32)
    bags = [
        bag
        for chunk in text_runs(sample.texts)
        for bag in _build_feature_bags(sample.texts[chunk], settings)
    ]
    # An embedding update's effect on the document mean is scaled by the sum of squared weights; compensate for that.
    grad_scale = 1 / float(
        np.median([weights @ weights for _, weights in bags if len(weights)] or [1])
    )

    shuffled_indices = chain.from_iterable(rng.permutation(len(bags)) for _ in count())
    for step, doc_index in enumerate(
        islice(shuffled_indices, settings.updates if bags else 0)
    ):
        buckets, weights = bags[doc_index]
        vectors = embeddings.take(buckets, axis=0)
        doc_vector = weights @ vectors
        grad = _softmax(doc_vector @ output + bias)
        grad[sample.labels[doc_index]] -= 1
        grad *= settings.learning_rate * (1 - step / settings.updates)
        embeddings[buckets] = vectors - np.outer(weights, grad_scale * (output @ grad))
        output -= np.outer(doc_vector, grad)
        bias -= grad
    return QualityModel(embeddings, output, bias, settings.char_ngrams)


def _score_texts(
    texts: pa.Array,
    bucket_logits: np.ndarray,
    bias: np.ndarray,
    char_ngrams: tuple[int, ...],
) -> np.ndarray:
    features = _extract_features(texts, len(bucket_logits), char_ngrams)

    def sum_per_text(bucket_values: np.ndarray) -> np.ndarray:
        word_sums = np.bincount(
            features.subword_words, bucket_values[features.subword_buckets]
        )
        text_sums = np.bincount(
            features.word_owners, word_sums[features.words], len(texts)
        )
        return text_sums + np.bincount(
            features.pair_owners, bucket_values[features.pair_buckets], len(texts)
        )

    n_features = np.maximum(sum_per_text(np.ones(len(bucket_logits), np.int8)), 1)
    logits = np.stack(
        [sum_per_text(class_logits) / n_features for class_logits in bucket_logits.T],
        axis=1,
    )
    return _softmax(logits + bias)[:, 1]


def _build_feature_bags(
    texts: pa.Array, settings: QualitySettings
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each text's distinct buckets and their weights: the fraction of its features in each bucket."""
    features = _extract_features(texts, settings.buckets, settings.char_ngrams)
    buckets_by_word = features.subword_buckets[
        np.argsort(features.subword_words, kind="stable")
    ]
    subword_counts = np.bincount(features.subword_words)
    subword_buckets = buckets_by_word[
        concat_ranges(
            (np.cumsum(subword_counts) - subword_counts)[features.words],
            subword_counts[features.words],
        )
    ]
    text_indices = np.concatenate(
        [
            np.repeat(features.word_owners, subword_counts[features.words]),
            features.pair_owners,
        ]
    )
    packed_keys, counts = np.unique(
        text_indices << 32 | np.concatenate([subword_buckets, features.pair_buckets]),
        return_counts=True,
    )
    weights = (counts / np.bincount(text_indices)[packed_keys >> 32]).astype(np.float32)
    split_points = np.searchsorted(packed_keys >> 32, np.arange(1, len(texts)))
    return list(
        zip(
            np.split((packed_keys & 0xFFFFFFFF).astype(np.int32), split_points),
            np.split(weights, split_points),
        )
    )


def _extract_features(
    texts: pa.Array, n_buckets: int, char_ngrams: tuple[int, ...]
) -> _Features:
    def to_buckets(hashes: np.ndarray) -> np.ndarray:
        return (splitmix64(hashes) % np.uint64(n_buckets)).astype(np.int64)

    words, text_indices = split_words(texts)
    encoded = words.dictionary_encode()
    word_ids = encoded.indices.to_numpy()
    word_hashes = hash_strings(encoded.dictionary)

    # Pad each distinct word with spaces to distinguish its prefix and suffix n-grams.
    padded = "".join(
        f" {word} " for word in encoded.dictionary.to_numpy(zero_copy_only=False)
    )
    chars = np.frombuffer(padded.encode("utf-32-le"), "<u4").astype(np.uint64)
    char_word_ids = np.repeat(
        np.arange(len(word_hashes)), pc.utf8_length(encoded.dictionary).to_numpy() + 2
    )
    subword_hashes = [word_hashes]
    subword_word_ids = [np.arange(len(word_hashes))]
    rolling_hashes = np.zeros(len(chars), np.uint64)
    for length in range(1, max(char_ngrams) + 1):
        last_chars = chars[length - 1 :]
        rolling_hashes = rolling_hashes[: len(last_chars)] * HASH_BASE + last_chars
        if length in char_ngrams:
            same_word = char_word_ids[: len(last_chars)] == char_word_ids[length - 1 :]
            subword_hashes.append(rolling_hashes[same_word])
            subword_word_ids.append(char_word_ids[length - 1 :][same_word])

    # A bigram's hash is the difference of its word hashes, so all doubled words, even unseen ones, share one embedding.
    same_text = text_indices[1:] == text_indices[:-1]
    bigram_buckets = to_buckets(np.diff(word_hashes[word_ids])[same_text])
    return _Features(
        word_ids,
        text_indices,
        to_buckets(np.concatenate(subword_hashes)),
        np.concatenate(subword_word_ids),
        bigram_buckets,
        text_indices[1:][same_text],
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)

"""Document quality scoring with regularised quadratic discriminant analysis (QDA) on simple text statistics.

High-quality prose forms one compact cluster in feature space, while low-quality text deviates in many ways: all caps,
symbols, menus, repetition. One Gaussian per class, each with its own covariance, captures this; a linear model cannot.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackterm.llm.labels import sample_labelled_docs
from trackterm.llm.texts import (
    distinct_per_run,
    list_array,
    split_words,
    text_slices,
    utf8_bytes,
)

QUALITY_THRESHOLD = 0.3
TRAINING_ROWS = 50_000
# Shrinkage of each class covariance towards the pooled covariance and a spherical target, tuned by cross-validation.
POOLING_GRID = (0.0, 0.01, 0.1)
SPHERING_GRID = (0.001, 0.01, 0.05, 0.2)
_FOLDS = 4
# Smooth ratios by adding this many plain words to every text, so that very short texts do not get extreme values.
_PRIOR_WORDS = 10
_BYTES_PER_WORD = 6

_PROSE_PUNCTUATION = ".,;:?'\"()-"
_BYTE_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "symbols": "".join(
        char for char in string.punctuation if char not in _PROSE_PUNCTUATION
    ),
    "prose_marks": _PROSE_PUNCTUATION,
    "line_breaks": "\n",
}
STATISTICS = (
    "words",
    "word_length",
    *_BYTE_CLASSES,
    "words_ending_in_symbols",
    "short_words",
    "stutters",
    "repeated_words",
    "repeated_trigrams",
)


def _count_between(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def _compute_batch_statistics(texts: pa.Array) -> np.ndarray:
    data, byte_offsets = utf8_bytes(texts)
    words = split_words(texts)
    word_counts = np.diff(words.bounds)
    word_lengths = words.ends - words.starts
    smoothed_words = word_counts + _PRIOR_WORDS
    smoothed_bytes = np.diff(byte_offsets) + _PRIOR_WORDS * _BYTES_PER_WORD

    byte_to_class = np.zeros(256, np.uint8)
    for class_id, chars in enumerate(_BYTE_CLASSES.values(), 1):
        byte_to_class[list(chars.encode())] = class_id
    classes = np.frombuffer(data.tobytes().translate(byte_to_class.tobytes()), np.uint8)
    byte_stats = [
        _count_between(classes == class_id, byte_offsets)
        for class_id in range(1, len(_BYTE_CLASSES) + 1)
    ]

    repeats_previous = np.zeros(len(word_lengths) + 1, bool)
    repeats_previous[1:-1] = words.hashes[1:] == words.hashes[:-1]
    repeats_previous[words.bounds] = False
    trigrams, trigram_offsets = words.shingles(3)
    word_stats = [
        _count_between(
            classes[words.ends - 1] == byte_to_class[ord("#")], words.bounds
        ),
        _count_between(word_lengths <= 3, words.bounds),
        _count_between(repeats_previous, words.bounds),
        word_counts - np.diff(distinct_per_run(words.hashes, words.bounds)[1]),
        np.diff(trigram_offsets)
        - np.diff(distinct_per_run(trigrams, trigram_offsets)[1]),
    ]
    ratios = [
        *(count / smoothed_bytes for count in byte_stats),
        *(count / smoothed_words for count in word_stats),
    ]
    return np.column_stack(
        [
            np.log(smoothed_words),
            np.log(smoothed_bytes / smoothed_words),
            *np.sqrt(ratios),
        ]
    )


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of ``STATISTICS`` per text, with log sizes and square-root ratios to stabilise variance."""
    return np.concatenate(
        [
            np.empty((0, len(STATISTICS))),
            *(_compute_batch_statistics(texts[rows]) for rows in text_slices(texts)),
        ]
    )


@dataclass(frozen=True)
class Gaussian:
    """A prior-weighted class density. Stores the inverse Cholesky factor, so distances take one matrix product."""

    mean: np.ndarray
    inverse_factor: np.ndarray
    log_weight: float

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray, prior: float) -> Gaussian:
        factor = np.linalg.cholesky(covariance)
        return cls(
            mean, np.linalg.inv(factor), np.log(prior) - np.log(np.diag(factor)).sum()
        )

    def log_density(self, features: np.ndarray) -> np.ndarray:
        whitened = (features - self.mean) @ self.inverse_factor.T
        return self.log_weight - 0.5 * np.einsum("ij,ij->i", whitened, whitened)


@dataclass(frozen=True)
class QualityModel:
    poor: Gaussian
    good: Gaussian

    def score(self, features: np.ndarray) -> np.ndarray:
        log_odds = self.good.log_density(features) - self.poor.log_density(features)
        return np.exp(-np.logaddexp(0, -log_odds))


def fit_discriminant(
    features: np.ndarray, labels: np.ndarray, pooling: float, sphering: float
) -> QualityModel:
    """Fit Friedman's regularised discriminant, scaling the spherical target by each feature's overall variance.

    If either class has fewer than two examples, every score is 0.5, so the default threshold drops nothing.
    """
    num_features = features.shape[1]
    by_class = [features[labels == label] for label in (0, 1)]
    priors = [(len(samples) + 1) / (len(features) + 2) for samples in by_class]
    if min(map(len, by_class)) < 2:
        return QualityModel(
            *[Gaussian.of(np.zeros(num_features), np.eye(num_features), 0.5)] * 2
        )
    covariances = [np.cov(samples, rowvar=False) for samples in by_class]
    pooled = np.average(covariances, axis=0, weights=priors)
    diagonal = np.diag(features.var(axis=0) + 1e-4)
    shrunk = [
        (1 - sphering) * ((1 - pooling) * cov + pooling * pooled) + sphering * diagonal
        for cov in covariances
    ]
    return QualityModel(
        *map(
            Gaussian.of, (samples.mean(axis=0) for samples in by_class), shrunk, priors
        )
    )


def _validation_error(
    features: np.ndarray, labels: np.ndarray, pooling: float, sphering: float
) -> float:
    fold_ids = np.arange(len(features)) % _FOLDS
    error = 0.0
    for held_out in (fold_ids == fold_id for fold_id in range(_FOLDS)):
        model = fit_discriminant(
            features[~held_out], labels[~held_out], pooling, sphering
        )
        error += np.square(model.score(features[held_out]) - labels[held_out]).sum()
    return error


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_rows: int = TRAINING_ROWS,
) -> QualityModel:
    """Fit the model to the statistics of at most ``max_rows`` labelled documents. Label 1 means high quality."""

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.column_stack(
                [batch["label"].to_numpy(), text_statistics(batch["text"])]
            )
            yield pa.record_batch(
                {
                    "row": list_array(
                        rows.ravel(), np.arange(len(rows) + 1) * rows.shape[1]
                    )
                }
            )

    sample = (
        sample_labelled_docs(docs, labels, label, max_rows)
        .mapInArrow(extract_features, "row array<double>")
        .toArrow()
    )
    rows = (
        sample["row"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, 1 + len(STATISTICS))
    )
    # Sort so that fold assignment does not depend on task completion order.
    rows = rows[np.lexsort(rows.T[::-1])]
    features, targets = rows[:, 1:], rows[:, 0]
    best_params = min(
        product(POOLING_GRID, SPHERING_GRID),
        key=lambda params: _validation_error(features, targets, *params),
    )
    return fit_discriminant(features, targets, *best_params)


def predict_quality(text: Column | str, model: QualityModel) -> Column:
    """Return the probability that a text is high quality, based on statistics of the full text."""

    @F.arrow_udf("double")
    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(text_statistics(texts)))

    return score_batch(text)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``(doc_id, score)`` for every row, in one pass without a shuffle.

    Null text is scored as an empty string, whose ratios are all zero. Duplicate rows and null ids are also scored.
    Each text is loaded in full by one task, regardless of length. Empty input returns no rows.
    """
    return docs.select("doc_id", predict_quality("text", model).alias("score"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score at least ``threshold``, preserving all columns."""
    return docs.filter(predict_quality("text", model) >= threshold)

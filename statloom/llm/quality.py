"""Quality classifier using regularised quadratic discriminant analysis on document features.

Each class is modelled as a Gaussian over twelve document-level features, with log and square root
transforms to stabilise their variances. Each class covariance is shrunk towards the diagonal of the
overall covariance (after Friedman, 1989) and factorised once. Scoring then takes two triangular
matrix products, which give the difference between the class log-densities.
"""

import string
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statloom.llm.batches import rows_as_lists, with_text_columns
from statloom.llm.examples import sample_labelled_texts
from statloom.llm.words import (
    Words,
    byte_lookup_table,
    find_duplicate_keys,
    segment_sums,
    salt_hashes_by_text,
)

FEATURE_NAMES = (
    *("log_words", "log_word_length", "log_length_spread", "log_line_words"),
    *("capitals", "digits", "stops", "exclamations", "symbols"),
    *("short_words", "repeated_words", "stutters"),
)

_CHARACTER_CLASSES = {
    "capitals": byte_lookup_table(string.ascii_uppercase),
    "digits": byte_lookup_table(string.digits),
    "stops": byte_lookup_table(".,;:"),
    "exclamations": byte_lookup_table("!?"),
    "symbols": byte_lookup_table("#*$%&|<>"),
}
_SHORT_WORD_LENGTH = 3
_LONG_WORD_LENGTH = 20
# Variance floor, so that a feature that was constant in training can't dominate the score.
_MIN_VARIANCE = 1e-4


@dataclass(frozen=True)
class Gaussian:
    """Class-conditional Gaussian; ``whitening`` is the inverse Cholesky factor of its covariance."""

    mean: np.ndarray
    whitening: np.ndarray

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray) -> "Gaussian":
        return cls(mean, np.linalg.inv(np.linalg.cholesky(covariance)))

    def log_density(self, points: np.ndarray) -> np.ndarray:
        """Return the log-density at each row of ``points``, up to an additive constant."""
        mahalanobis = (((points - self.mean) @ self.whitening.T) ** 2).sum(axis=1)
        return np.log(np.diag(self.whitening)).sum() - mahalanobis / 2


@dataclass(frozen=True)
class QualityModel:
    """Prior log-odds of label 1 and the class Gaussians (``None`` if a class had no examples)."""

    prior_log_odds: float
    classes: tuple[Gaussian, Gaussian] | None

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row of ``features``."""
        log_odds = np.full(len(features), self.prior_log_odds)
        if self.classes:
            negative, positive = self.classes
            log_odds += positive.log_density(features) - negative.log_density(features)
        return np.exp(-np.logaddexp(0, -log_odds))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    shrinkage: float = 0.1,
    max_labelled: int = 200_000,
) -> QualityModel:
    """Fit the classifier on at most ``max_labelled`` rows of ``labels`` (``doc_id``, ``label``).

    Label 1 is high quality and 0 is low quality; other labels are ignored. Only per-class moments
    are collected to the driver. If either class has no examples, the model scores every text with
    the smoothed prior of label 1.
    """
    if not 0 < shrinkage <= 1:
        raise ValueError("The shrinkage must be above 0 and at most 1")
    n_features = len(FEATURE_NAMES)
    pairs = list(combinations_with_replacement(range(n_features), 2))
    examples = with_text_columns(
        sample_labelled_texts(docs, labels.filter("label IN (0, 1)"), max_labelled),
        lambda texts: {"x": rows_as_lists(text_statistics(texts))},
        "x array<double>",
    )
    moments = examples.groupBy("label").agg(
        F.count("*").alias("n"),
        F.expr(f"array({', '.join(f'sum(x[{i}])' for i in range(n_features))})").alias(
            "sums"
        ),
        F.expr(f"array({', '.join(f'sum(x[{i}] * x[{j}])' for i, j in pairs)})").alias(
            "products"
        ),
    )
    counts = np.zeros(2)
    sums = np.zeros((2, n_features))
    products = np.zeros((2, n_features, n_features))
    rows, cols = np.array(pairs).T
    for label, *class_moments in moments.collect():
        counts[int(label)], sums[int(label)], upper_triangle = class_moments
        products[int(label), rows, cols] = products[int(label), cols, rows] = (
            upper_triangle
        )

    prior_log_odds = float(np.log((counts[1] + 1) / (counts[0] + 1)))
    if not counts.all():
        return QualityModel(prior_log_odds, None)
    _, overall_cov = _mean_and_covariance(
        counts.sum(), sums.sum(axis=0), products.sum(axis=0)
    )
    target_cov = np.diag(np.maximum(np.diag(overall_cov), _MIN_VARIANCE))
    class_params = map(_mean_and_covariance, counts, sums, products)
    negative, positive = (
        Gaussian.of(mean, (1 - shrinkage) * cov + shrinkage * target_cov)
        for mean, cov in class_params
    )
    return QualityModel(prior_log_odds, (negative, positive))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add or replace ``score``, the probability that the whole ``text`` is high quality.

    The score depends only on the text, so identical texts get identical scores. A null text is
    scored as an empty string, whose features are all zero.
    """
    return with_text_columns(
        docs,
        lambda texts: {"score": model.scores(text_statistics(texts))},
        "score double",
    )


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute each text's features, in ``FEATURE_NAMES`` order.

    Counts and lengths are log-transformed, and ratios are square-root-transformed.
    """
    words = Words.of(texts)
    n_words = np.maximum(words.counts, 1)
    n_chars = np.maximum(words.per_text(words.lengths), 1)
    n_lines = segment_sums(words.data == ord("\n"), words.text_offsets)
    # Cap word lengths so that a single URL or key doesn't skew the features of a short text.
    lengths = np.minimum(words.lengths, _LONG_WORD_LENGTH)
    mean_length = words.per_text(lengths) / n_words
    variance = np.maximum(words.per_text(lengths**2) / n_words - mean_length**2, 0)

    keys = salt_hashes_by_text(words.hashes, words.owners)
    is_consecutive_repeat = np.zeros(len(words), bool)
    is_consecutive_repeat[1:] = keys[1:] == keys[:-1]
    byte_counts = _byte_counts(words)
    features = {
        "log_words": np.log1p(words.counts),
        "log_word_length": np.log1p(mean_length),
        "log_length_spread": np.log1p(np.sqrt(variance)),
        "log_line_words": np.log1p(words.counts / n_lines),
        **{
            name: np.sqrt(byte_counts @ mask / n_chars)
            for name, mask in _CHARACTER_CLASSES.items()
        },
        "short_words": np.sqrt(words.per_text(lengths <= _SHORT_WORD_LENGTH) / n_words),
        "repeated_words": np.sqrt(
            words.per_text(find_duplicate_keys(keys)[1]) / n_words
        ),
        "stutters": np.sqrt(words.per_text(is_consecutive_repeat) / n_words),
    }
    return np.column_stack([features[name] for name in FEATURE_NAMES])


def _byte_counts(words: Words) -> np.ndarray:
    """Return a histogram of byte values for each text."""
    sizes = np.diff(words.text_offsets)
    flat_indices = np.repeat(256 * np.arange(len(sizes)), sizes) + words.data
    return np.bincount(flat_indices, minlength=256 * len(sizes)).reshape(-1, 256)


def _mean_and_covariance(n: float, sums: np.ndarray, products: np.ndarray) -> tuple:
    mean = sums / n
    return mean, products / n - np.outer(mean, mean)

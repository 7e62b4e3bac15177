"""A document quality classifier trained with positive-unlabelled (PU) learning.

Given the fraction ``prior`` of good documents in the corpus and the logistic loss ``l``, training
minimises the non-negative risk of Kiryo et al. (NeurIPS 2017),

    prior * E_trusted[l(z)] + max(0, E_corpus[l(-z)] - prior * E_trusted[l(-z)]).

The prior comes from the best-bin estimator of Garg et al. (NeurIPS 2021). No sampling is used:
each Newton step is one pass over a narrow table with the signals of all documents.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbline.llm.arrays import from_matrix, sigmoid, to_matrix
from ebbline.llm.grouping import sum_arrays
from ebbline.llm.quality_signals import SIGNALS, measure
from ebbline.llm.storage import TempWorkspace
from ebbline.llm.words import map_chunks, configure_arrow_batch_size

N_FEATURES = 1 + 2 * len(SIGNALS)
# A signal only affects the score beyond this many standard deviations from the trusted mean.
TYPICAL_RANGE_STDDEVS = 2.0
MIN_STDDEV = 0.002
# Outliers rarely indicate quality, so the ridge penalty on positive weights is multiplied by this.
REWARD_PENALTY = 20
N_SCORE_BINS = 1_000


@dataclass(frozen=True)
class QualityModel:
    """A logistic model of how far each signal falls outside its typical range in trusted text."""

    means: np.ndarray
    deviations: np.ndarray
    weights: np.ndarray
    prior: float

    def features(self, signals: np.ndarray) -> np.ndarray:
        """Return an intercept and each signal's log-scaled excess above and below its range."""
        z_scores = (signals - self.means) / self.deviations
        excess = np.maximum(np.hstack([z_scores, -z_scores]) - TYPICAL_RANGE_STDDEVS, 0)
        return np.hstack([np.ones((len(signals), 1)), np.log1p(excess)])

    def score(self, signals: np.ndarray) -> np.ndarray:
        """Return the probability that each document is good, or 0 if it has no words."""
        has_words = signals[:, SIGNALS.index("log_words")] > 0
        return sigmoid(self.features(signals) @ self.weights) * has_words


class _Risk(NamedTuple):
    """A mean loss with its gradient and Hessian with respect to the weights."""

    value: float
    gradient: np.ndarray
    hessian: np.ndarray

    def plus(self, factor: float, other: "_Risk") -> "_Risk":
        return _Risk(
            *[term + factor * other_term for term, other_term in zip(self, other)]
        )


def fit_quality_model(
    documents: DataFrame,
    trusted: DataFrame,
    prior: float | None = None,
    ridge: float = 1.0,
    max_steps: int = 30,
) -> QualityModel:
    """Fit a model with ``documents`` as unlabelled data and the ``trusted`` ids as positives.

    ``trusted`` should hold the ``doc_id`` values of a random sample of the good documents.
    ``prior`` is estimated unless given. Documents are deduplicated by their signals, so heavily
    duplicated text cannot skew the statistics. Null text is treated as empty, and duplicate or
    unknown trusted ids are ignored. If no document is trusted, every text with words scores 0.5.
    """

    @F.arrow_udf("array<float>")
    def compute_signals(texts: pa.Array) -> pa.Array:
        return from_matrix(map_chunks(measure, texts))

    configure_arrow_batch_size(documents.sparkSession)
    labels_df = trusted.select("doc_id", F.lit(True).alias("trusted")).distinct()
    signals_df = documents.select("doc_id", compute_signals("text").alias("signals"))
    labelled_df = signals_df.join(labels_df, "doc_id", "left").fillna(False)
    with TempWorkspace(documents.sparkSession, "quality") as workspace:
        training_df = workspace.store(
            labelled_df.groupBy("signals").agg(F.max("trusted").alias("trusted"))
        )
        by_signal = (
            training_df.filter("trusted").select(F.posexplode("signals")).groupBy("pos")
        )
        signal_stats = sorted(
            by_signal.agg(F.avg("col"), F.stddev_pop("col"), F.count("*")).collect()
        )
        if not signal_stats:
            return QualityModel(np.zeros(1), np.ones(1), np.zeros(N_FEATURES), math.nan)
        _, means, stddevs, (n_trusted, *_) = np.array(signal_stats).T
        ridge /= n_trusted
        model = QualityModel(
            means, stddevs.clip(MIN_STDDEV), np.zeros(N_FEATURES), prior
        )

        def evaluate_risks(weights: np.ndarray) -> list[_Risk]:
            return _compute_risks(training_df, replace(model, weights=weights))

        if prior is None:
            # A trusted-vs-unlabelled classifier ranks documents the same way as the target model.
            ranking_weights = _minimise_risk(
                evaluate_risks, model.weights, 1.0, 0.0, ridge, max_steps
            )
            model = replace(model, weights=ranking_weights)
            prior = _estimate_prior(training_df, model)
        weights = _minimise_risk(
            evaluate_risks, model.weights, prior, prior, ridge, max_steps
        )
        return replace(model, weights=weights, prior=prior)


def with_quality_score(
    documents: DataFrame, model: QualityModel, column: str = "score"
) -> DataFrame:
    """Add or replace ``column`` with the quality score, computed from the full ``text`` only.

    Every row is kept. A null, empty or blank text scores 0.
    """
    return documents.withColumn(column, _make_score_udf(model)("text"))


def filter_by_quality(
    documents: DataFrame, model: QualityModel, threshold: float = 0.3
) -> DataFrame:
    """Return the rows that score at least ``threshold``, with their columns unchanged."""
    return documents.filter(_make_score_udf(model)("text") >= threshold)


def _make_score_udf(model: QualityModel) -> Callable:
    @F.arrow_udf("double")
    def quality_score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(map_chunks(measure, texts)))

    return quality_score


def _compute_risks(training_df: DataFrame, model: QualityModel) -> list[_Risk]:
    """Compute three risks: trusted rows as positive, trusted as negative, and all as negative."""

    def compute_loss_terms(features: np.ndarray, sign: int) -> np.ndarray:
        margins = sign * (features @ model.weights)
        slopes = sigmoid(-margins)
        hessian = features.T @ (features * (slopes * (1 - slopes))[:, None])
        count_and_loss = [len(features), np.logaddexp(0, -margins).sum()]
        return np.concatenate(
            [count_and_loss, -sign * slopes @ features, hessian.ravel()]
        )

    def compute_batch_terms(batch: pa.RecordBatch) -> np.ndarray:
        features = model.features(to_matrix(batch["signals"]))
        trusted = features[batch["trusted"].to_numpy(zero_copy_only=False)]
        return np.stack(
            [
                compute_loss_terms(trusted, 1),
                compute_loss_terms(trusted, -1),
                compute_loss_terms(features, -1),
            ]
        )

    sums = sum_arrays(
        training_df, compute_batch_terms, (3, 2 + N_FEATURES + N_FEATURES**2)
    )
    return [
        _Risk(
            mean[1],
            mean[2 : 2 + N_FEATURES],
            mean[2 + N_FEATURES :].reshape(N_FEATURES, -1),
        )
        for mean in sums / sums[:, :1]
    ]


def _minimise_risk(
    risk_fn: Callable[[np.ndarray], list[_Risk]],
    weights: np.ndarray,
    positive_weight: float,
    correction: float,
    ridge: float,
    max_steps: int,
    tolerance: float = 5e-4,
) -> np.ndarray:
    """Minimise ``positive risk + max(0, corrected negative risk) + ridge`` by damped Newton."""
    best_loss, step = math.inf, np.zeros_like(weights)
    for _ in range(max_steps):
        trial_weights = weights + step
        trusted_positive, trusted_negative, corpus_negative = risk_fn(trial_weights)
        l2_coeffs = ridge * np.append(
            1, np.where(trial_weights[1:] > 0, REWARD_PENALTY, 1)
        )
        penalty = _Risk(
            l2_coeffs @ trial_weights**2 / 2,
            l2_coeffs * trial_weights,
            np.diag(l2_coeffs),
        )
        positive = penalty.plus(positive_weight, trusted_positive)
        negative = corpus_negative.plus(-correction, trusted_negative)
        improvement = best_loss - (loss := positive.value + max(0.0, negative.value))
        if improvement > 0:
            weights = trial_weights
            best_loss = loss
            step = _newton_step(positive, negative)
        else:
            step = step / 2
        if abs(improvement) < tolerance:
            break
    return weights


def _newton_step(positive: _Risk, negative: _Risk) -> np.ndarray:
    """Return the step that minimises the quadratic model of ``positive + max(0, negative)``.

    This is the Newton step on ``positive + multiplier * negative``, where bisection finds the
    largest multiplier up to 1 that does not drive the negative risk below zero.
    """
    low, high = 0.0, 1.0
    for _ in range(30):
        multiplier = (low + high) / 2
        combined = positive.plus(multiplier, negative)
        step = -np.linalg.solve(combined.hessian, combined.gradient)
        predicted_risk = (
            negative.value
            + negative.gradient @ step
            + step @ negative.hessian @ step / 2
        )
        low, high = (multiplier, high) if predicted_risk > 0 else (low, multiplier)
    return step


def _estimate_prior(
    training_df: DataFrame, ranking_model: QualityModel, delta: float = 0.1
) -> float:
    """Estimate the prior as the ratio of the corpus and trusted fractions above a score threshold.

    The ratio equals the prior if only good documents exceed the threshold, and is larger otherwise.
    The threshold is therefore chosen to minimise the ratio's upper confidence bound, which has
    error probability ``delta``.
    """

    def compute_histograms(batch: pa.RecordBatch) -> np.ndarray:
        bins = (
            (1 - ranking_model.score(to_matrix(batch["signals"]))) * (N_SCORE_BINS - 1)
        ).astype(int)
        trusted_bins = bins[batch["trusted"].to_numpy(zero_copy_only=False)]
        return np.stack(
            [
                np.bincount(indices, minlength=N_SCORE_BINS)
                for indices in (trusted_bins, bins)
            ]
        )

    counts_above = sum_arrays(
        training_df, compute_histograms, (2, N_SCORE_BINS)
    ).cumsum(axis=1)
    totals = counts_above[:, -1:]
    trusted_fraction, corpus_fraction = counts_above[:, counts_above[0] > 0] / totals
    margin = np.sqrt(math.log(4 / delta) / (2 * totals)).sum()
    best_bin = np.argmin((corpus_fraction + margin) / trusted_fraction)
    return float(corpus_fraction[best_bin] / trusted_fraction[best_bin])

"""Logistic regression on bounded-size inputs, and Platt scaling to calibrate scores into probabilities."""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import tanh

_MAX_ITERATIONS = 50


@dataclass(frozen=True)
class LogisticModel:
    """A linear model of log-odds."""

    weights: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, counts: np.ndarray, ridge: float
    ) -> Self:
        """Fit with Newton's method, using `counts` as sample weights.

        Labels are smoothed as in Platt scaling, so the coefficients stay finite even when the classes are
        separable or one is missing. Empty input yields a model that predicts a probability of 0.5.
        """
        targets = smooth_labels(labels, counts)
        design = np.column_stack([features, np.ones(len(features))])
        penalty = np.append(np.full(features.shape[1], ridge), 1e-6)

        def loss(weights: np.ndarray) -> float:
            log_odds = design @ weights
            return (
                counts @ (np.logaddexp(0, log_odds) - targets * log_odds)
                + penalty @ weights**2 / 2
            )

        weights = np.zeros(len(penalty))
        for _ in range(_MAX_ITERATIONS):
            fitted = probability(design @ weights)
            gradient = design.T @ (counts * (fitted - targets)) + penalty * weights
            scaled = design * np.sqrt(counts * fitted * (1 - fitted))[:, None]
            step = np.linalg.solve(scaled.T @ scaled + np.diag(penalty), gradient)
            current_loss = loss(weights)
            if gradient @ step <= 1e-8 * (1 + current_loss):
                break
            while loss(weights - step) > current_loss:
                step /= 2
            weights = weights - step
        return cls(weights[:-1], float(weights[-1]))

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return the log-odds for each row of `features`, independent of the other rows in the batch."""
        return (features * self.weights).sum(axis=1) + self.intercept


def smooth_labels(labels: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return Platt's smoothed target probabilities, which approach 0 or 1 as the class size grows."""
    positives = counts[labels].sum()
    negatives = counts[~labels].sum()
    return np.where(labels, (positives + 1) / (positives + 2), 1 / (negatives + 2))


def probability(log_odds: np.ndarray) -> np.ndarray:
    """Apply the logistic (sigmoid) function, in a form that cannot overflow."""
    return (1 + np.tanh(log_odds / 2)) / 2


@dataclass(frozen=True)
class PlattScaler:
    """Platt scaling: models the log-odds of the positive class as an increasing linear function of a score."""

    slope: float
    intercept: float

    @classmethod
    def fit(
        cls,
        scores: np.ndarray,
        labels: np.ndarray,
        counts: np.ndarray,
        prior: float = 0.5,
    ) -> Self:
        """Fit to the scores of examples held out from the scoring model's training data.

        Scores are clipped to the range between the class medians, so that easy examples do not flatten the slope.
        If a class is missing, or the labels contradict the direction of the score, fall back to a slope of 1 with
        the log-odds of the base rate as the intercept. With no examples, the base rate is `prior`.
        """
        if labels.any() and not labels.all():
            masks = (~labels, labels)
            low, high = (
                np.quantile(
                    scores[mask], 0.5, weights=counts[mask], method="inverted_cdf"
                )
                for mask in masks
            )
            if (gap := float(high - low)) > 1e-9:
                model = LogisticModel.fit(
                    scores.clip(low, high)[:, None] / gap, labels, counts, ridge=1e-4
                )
                if model.weights[0] > 0:
                    return cls(float(model.weights[0]) / gap, model.intercept)
        return cls(
            1.0,
            math.log(
                (counts[labels].sum() + 2 * prior)
                / (counts[~labels].sum() + 2 * (1 - prior))
            ),
        )

    @classmethod
    def fit_table(cls, examples: DataFrame, prior: float = 0.5) -> Self:
        """Fit to all `examples`, whose two columns are a per-symbol log-likelihood ratio and a boolean label.

        Only a histogram with a bin width of 0.001 is collected. It stays small because the ratios have a narrow range.
        """
        histogram = (
            examples.toDF("score", "label")
            .groupBy(F.round("score", 3), "label")
            .count()
            .collect()
        )
        scores, labels, counts = np.array(sorted(histogram), float).reshape(-1, 3).T
        return cls.fit(scores, labels > 0, counts, prior)

    def log_odds(self, scores: np.ndarray) -> np.ndarray:
        """Return the calibrated log-odds for `scores`."""
        return self.slope * scores + self.intercept

    def probability(self, score: Column) -> Column:
        """Return the calibrated probability for `score`."""
        return (1 + tanh((self.slope * score + self.intercept) / 2)) / 2

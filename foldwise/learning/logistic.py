"""Logistic regression, solved to its exact optimum by Newton's method.

Each pass aggregates the loss, gradient and Hessian of every unconverged fit over all rows. The solver is warm-started
from the weighted mean of local estimates that tasks compute while counting their rows. The warm start does not
change the optimum, but lets any number of fits converge in about four passes, whereas fitting them sequentially
takes dozens of passes each.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from foldwise.learning.fits import Block, FitSpec, balanced_weights, sigmoid
from foldwise.learning.rows import TrainingRows

MAX_PASSES = 100
CONVERGENCE_TOLERANCE = 1e-9


class LinearModel(NamedTuple):
    """An intercept followed by one weight per standardised feature. All NaN if the training data has only one class."""

    center: np.ndarray
    spread: np.ndarray
    weights: np.ndarray

    def design(self, features: np.ndarray) -> np.ndarray:
        """Build the design matrix: a row of ones for the intercept, followed by the standardised features."""
        return np.vstack(
            [
                np.ones(features.shape[1]),
                (features - self.center[:, None]) / self.spread[:, None],
            ]
        )

    def predict(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self.weights @ self.design(features))

    @property
    def importances(self) -> np.ndarray:
        return np.abs(self.weights[1:])


@dataclass(frozen=True)
class Logistic:
    """Minimises ``c`` times the summed log loss plus half the squared weights; the intercept is not penalised."""

    c: float = 1.0
    balanced: bool = False
    standardise: bool = False

    @staticmethod
    def train(training: TrainingRows, fits: Sequence[FitSpec]) -> list[LinearModel]:
        initial_passes = list(map(_InitialPass, fits))
        states = list(
            map(
                _InitialPass.descent,
                initial_passes,
                training.total(fits, initial_passes, _InitialPass.figures),
            )
        )
        for _ in range(MAX_PASSES):
            active = [state for state in states if not state.finished]
            if not active:
                return [state.model for state in states]
            n_values = sum(len(state.model.weights) ** 2 for state in active)
            totals = training.total(
                [state.fit for state in active],
                active,
                _OptimiserState.derivatives,
                n_values,
            )
            for state, derivatives in zip(active, totals):
                state.advance(derivatives)
        raise ArithmeticError(
            f"Logistic regression did not converge in {MAX_PASSES} passes"
        )


def _moments(fit: FitSpec, block: Block) -> np.ndarray:
    features, labels = fit.training_data(block)
    return np.concatenate(
        [[len(labels), labels.sum()], features.sum(1), (features * features).sum(1)]
    )


class _InitialPass:
    """A fit's first pass. Each task has its own copy and solves at most one block to get a warm-start estimate."""

    def __init__(self, fit: FitSpec) -> None:
        self.fit, self.has_guessed = fit, False

    def figures(self, block: Block) -> np.ndarray:
        """Return the local estimate's row count, the estimate weighted by that count, and the block's moments."""
        moments = _moments(self.fit, block)
        estimate = np.zeros(len(self.fit.inputs) + 2)
        n_rows, n_positive = moments[:2]
        if (
            not self.has_guessed
            and 0 < n_positive < n_rows
            and np.isfinite(moments).all()
        ):
            self.has_guessed, local_state = True, _OptimiserState(self.fit, moments)
            for _ in range(MAX_PASSES):
                local_state.advance(local_state.derivatives(block))
                if local_state.finished:
                    center, scale, weights = local_state.model
                    slopes = weights[1:] / scale
                    estimate = n_rows * np.concatenate(
                        [[1, weights[0] - slopes @ center], slopes]
                    )
                    break
        return np.concatenate([estimate, moments])

    def descent(self, totals: np.ndarray) -> _OptimiserState:
        """Build the initial optimiser state from the aggregated output of ``figures``."""
        (n_estimate_rows,), estimate_sum, moments = np.split(
            totals, [1, len(self.fit.inputs) + 2]
        )
        state = _OptimiserState(self.fit, moments)
        if n_estimate_rows:
            state.start_at(
                estimate_sum[0] / n_estimate_rows, estimate_sum[1:] / n_estimate_rows
            )
        return state


class _OptimiserState:
    """The Newton solver state of one fit, carried between passes."""

    def __init__(self, fit: FitSpec, moments: np.ndarray) -> None:
        if np.isnan(moments).any():
            raise ValueError(
                f"The inputs of {fit.model} have gaps; fill them before a logistic regression"
            )
        n_rows, n_positive = moments[:2]
        mean, mean_square = moments[2:].reshape(2, -1) / max(n_rows, 1)
        variance = mean_square - mean * mean
        is_scaled = (variance > 1e-13 * mean_square) & fit.learner.standardise
        self.fit = fit
        self.class_weights = (
            balanced_weights(n_rows, n_positive) if fit.learner.balanced else (1.0, 1.0)
        )
        self.finished = not 0 < n_positive < n_rows
        weights = np.full(len(mean) + 1, np.nan if self.finished else 0.0)
        if not (self.finished or fit.learner.balanced):
            weights[0] = np.log(n_positive / (n_rows - n_positive))
        self.model = LinearModel(
            mean, np.sqrt(np.where(is_scaled, variance, 1.0)), weights
        )
        self.loss = np.inf
        self.step = np.zeros_like(weights)
        class_totals = fit.learner.c * np.multiply(
            self.class_weights, [n_rows - n_positive, n_positive]
        )
        self.blind_loss = (
            np.inf
            if self.finished
            else class_totals @ np.logaddexp(0, [weights[0], -weights[0]])
        )
        self.blind_weights = None

    def start_at(self, intercept: float, slopes: np.ndarray) -> None:
        """Warm-start from unscaled coefficients. They are discarded if the intercept-only model has a lower loss."""
        center, scale, weights = self.model
        self.blind_weights = weights.copy()
        weights[0], weights[1:] = intercept + slopes @ center, slopes * scale

    def derivatives(self, block: Block) -> np.ndarray:
        """Compute a block's contribution to the loss, gradient and Hessian."""
        features, labels = self.fit.training_data(block)
        if not len(labels):
            return np.zeros(1 + len(self.step) * (1 + len(self.step)))
        design = self.model.design(features)
        margin = self.model.weights @ design
        p = sigmoid(margin)
        sample_weight = self.fit.learner.c * np.take(
            self.class_weights, labels.astype(int)
        )
        loss = sample_weight @ (np.logaddexp(0, margin) - labels * margin)
        hessian = (design * (sample_weight * p * (1 - p))) @ design.T
        return np.concatenate(
            [[loss], design @ (sample_weight * (p - labels)), hessian.ravel()]
        )

    def advance(self, derivatives: np.ndarray) -> None:
        """Take a Newton step, or backtrack by half of the previous step if it increased the loss."""
        weights = self.model.weights
        is_penalised = np.arange(len(weights)) > 0
        loss = derivatives[0] + weights[1:] @ weights[1:] / 2
        fallback, self.blind_weights = self.blind_weights, None
        if fallback is not None and loss > self.blind_loss:
            weights[:] = fallback
            return
        if loss > self.loss:
            self.step /= 2
            weights -= self.step
            return
        gradient = derivatives[1 : len(weights) + 1] + is_penalised * weights
        hessian = derivatives[len(weights) + 1 :].reshape(len(weights), -1) + np.diag(
            is_penalised
        )
        self.loss, self.step = loss, -np.linalg.solve(hessian, gradient)
        weights += self.step
        self.finished = -gradient @ self.step < CONVERGENCE_TOLERANCE * loss

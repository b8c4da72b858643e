"""Linear regression via the normal equations, aggregated in a single pass for any number of fits."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from foldwise.learning.fits import Block, FitSpec
from foldwise.learning.rows import TrainingRows


class LeastSquaresModel(NamedTuple):
    """A fitted linear model with an intercept and one slope per feature."""

    intercept: float
    slopes: np.ndarray

    def predict(self, features: np.ndarray) -> np.ndarray:
        return self.intercept + self.slopes @ features

    @property
    def importances(self) -> None:
        return None


@dataclass(frozen=True)
class LeastSquares:
    """Ordinary least squares regression on the fit's ``label`` column.

    Constant features get a zero slope, and a model trained on no rows predicts 0.
    """

    @staticmethod
    def train(
        training: TrainingRows, fits: Sequence[FitSpec]
    ) -> list[LeastSquaresModel]:
        totals = training.total(fits, fits, _gram_matrix)
        return [
            _solve_normal_equations(total.reshape(len(fit.inputs) + 2, -1))
            for fit, total in zip(fits, totals)
        ]


def _gram_matrix(fit: FitSpec, block: Block) -> np.ndarray:
    features, targets = fit.training_data(block)
    augmented = np.vstack([np.ones(len(targets)), features, targets])
    return (augmented @ augmented.T).ravel()


def _solve_normal_equations(gram: np.ndarray) -> LeastSquaresModel:
    moments = gram / max(gram[0, 0], 1)
    means = moments[0, 1:]
    covariances = moments[1:, 1:] - np.outer(means, means)
    variances = covariances.diagonal()[:-1]
    stddevs = np.sqrt(
        np.where(variances > 1e-13 * moments.diagonal()[1:-1], variances, np.inf)
    )
    correlations = covariances[:-1, :-1] / np.outer(stddevs, stddevs)
    slopes = (
        np.linalg.lstsq(correlations, covariances[:-1, -1] / stddevs, rcond=1e-10)[0]
        / stddevs
    )
    return LeastSquaresModel(means[-1] - slopes @ means[:-1], slopes)

"""Model fit specifications: the learner, input features and training rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import TYPE_CHECKING, NamedTuple, Protocol

import numpy as np
import pyarrow as pa

from foldwise.operators.folds import N_FOLDS, SEED, fold_column

if TYPE_CHECKING:
    from foldwise.learning.rows import TrainingRows

Block = Mapping[str, np.ndarray]
"""A batch of rows within a task, stored as one float array per column with nulls as NaN."""


class Predictor(Protocol):
    """A trained model. Spark ML models score in the JVM; others ``predict`` on an ``(n_features, n_rows)`` matrix."""

    @property
    def importances(self) -> np.ndarray | None:
        """Feature importances of a model fitted on all rows, on an arbitrary scale, or ``None`` if unavailable."""


class Learner(Protocol):
    """Hyperparameters for one model type."""

    @staticmethod
    def train(training: TrainingRows, fits: Sequence[FitSpec]) -> list[Predictor]:
        """Train all ``fits`` of this model type together, even if their hyperparameters differ."""


@dataclass(frozen=True)
class FitSpec:
    """A model to train on all labelled rows outside ``fold``, or on all labelled rows if ``fold`` is ``None``.

    ``label`` names the target column. ``group`` restricts the fit to the rows with that ``group_no``.
    ``fill`` holds one imputation value per input feature.
    """

    model: str
    learner: Learner
    inputs: Sequence[str]
    fold: int | None = None
    repeat_no: int = 0
    seed: int = SEED
    label: str = "label"
    group: int | None = None
    fill: Sequence[float | None] | None = None

    @property
    def score_column(self) -> str:
        """Name of the score column shared by all fits of the same model and repeat."""
        return f"{self.model}_{self.repeat_no}" if self.repeat_no else self.model

    def per_fold(self, n_repeats: int = 1) -> list[FitSpec]:
        """Return a copy of this spec per held-out fold, for ``n_repeats`` repeats starting at ``repeat_no``."""
        repeat_nos = range(self.repeat_no, self.repeat_no + n_repeats)
        return [
            replace(self, repeat_no=repeat_no, fold=fold)
            for repeat_no in repeat_nos
            for fold in range(N_FOLDS)
        ]

    def seed_for(self, step: int) -> int:
        """Derive a deterministic seed from the fit's seed, repeat, fold and ``step``."""
        entropy = [
            self.seed,
            self.repeat_no,
            N_FOLDS if self.fold is None else self.fold,
            step,
        ]
        return int(np.random.SeedSequence(entropy).generate_state(1)[0])

    @property
    def is_learned(self) -> str:
        """SQL predicate equivalent to ``training_rows``."""
        return self._condition(f"{self.label} IS NOT NULL", in_fold="IS NOT TRUE")

    @property
    def is_scored(self) -> str:
        """SQL predicate equivalent to ``held_out_rows``."""
        return self._condition("true", in_fold="IS TRUE")

    def _condition(self, condition: str, in_fold: str) -> str:
        """Add group and fold filters. Spark codegen inlines numbers but not arrays, so folds share generated code."""
        if self.group is not None:
            condition += f" AND group_no = {self.group}"
        if self.fold is not None:
            condition += f" AND array_contains(array({self.fold}), {fold_column(self.repeat_no)}) {in_fold}"
        return condition

    def training_rows(self, block: Block) -> np.ndarray:
        """Return a boolean mask of the training rows."""
        mask = ~np.isnan(block[self.label]) & self._in_group(block)
        return (
            mask
            if self.fold is None
            else mask & (block[fold_column(self.repeat_no)] != self.fold)
        )

    def held_out_rows(self, block: Block) -> np.ndarray:
        """Return a boolean mask of the group's rows to score: the held-out fold, or all if ``fold`` is ``None``."""
        mask = self._in_group(block)
        return (
            mask
            if self.fold is None
            else mask & (block[fold_column(self.repeat_no)] == self.fold)
        )

    def matrix(self, block: Block, mask: np.ndarray) -> np.ndarray:
        """Return the ``(n_features, n_rows)`` matrix for the rows selected by ``mask``, imputed if ``fill`` is set."""
        if not len(row_indices := np.flatnonzero(mask)):
            return np.empty((len(self.inputs), 0))
        features = np.array([block[name].take(row_indices) for name in self.inputs])
        return (
            features
            if self.fill is None
            else np.where(
                np.isnan(features), np.array(self.fill, float)[:, None], features
            )
        )

    def training_data(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """Return the feature matrix and labels of the training rows."""
        mask = self.training_rows(block)
        return self.matrix(block, mask), block[self.label][mask]

    def _in_group(self, block: Block) -> np.ndarray:
        return (
            np.ones(len(block[self.inputs[0]]), bool)
            if self.group is None
            else block["group_no"] == self.group
        )


class TrainedModel(NamedTuple):
    """A fit specification and its trained predictor."""

    fit: FitSpec
    predictor: Predictor

    def for_any_row(self, output_col: str) -> TrainedModel:
        """Return a copy that writes scores to ``output_col`` for every row, not just the held-out fold."""
        return TrainedModel(
            replace(self.fit, model=output_col, fold=None, repeat_no=0), self.predictor
        )


def get_required_columns(
    fits: Sequence[FitSpec], available_cols: Sequence[str]
) -> list[str]:
    """Return the subset of ``available_cols`` required by the fits."""
    required = {
        name
        for fit in fits
        for name in (*fit.inputs, fit.label, fold_column(fit.repeat_no), "group_no")
    }
    return [name for name in available_cols if name in required]


def as_block(batch: pa.RecordBatch | pa.Table) -> Block:
    """Convert an Arrow batch of numeric columns to a ``Block``."""
    return {
        name: batch[name].to_numpy(zero_copy_only=False).astype(float)
        for name in batch.column_names
    }


def sigmoid(margin: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities, clipping the exponent to avoid overflow."""
    return 1 / (1 + np.exp(np.minimum(-margin, 80)))


def balanced_weights(n_rows: float, n_positive: float) -> tuple[float, float]:
    """Return the negative and positive class weights that give both classes the same total weight."""
    return n_rows / (2 * max(n_rows - n_positive, 1)), n_rows / (2 * max(n_positive, 1))

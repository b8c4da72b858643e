"""Gradient-boosted trees and random forests.

All tree fits in a job share the data passes run by the ``growth`` module. Missing values need no imputation.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate
from math import ceil, log, sqrt
from typing import NamedTuple

import numpy as np

from foldwise.learning.binning import to_bins
from foldwise.learning.fits import FitSpec, sigmoid
from foldwise.learning.groves import BinnedRows, TreeGroup, TreeParams
from foldwise.learning.growth import TreeTrainer, TrainingPlan
from foldwise.learning.rows import TrainingRows

# Size limits for a whole model, for the part of a forest trained concurrently, and for one tree group's histograms.
MAX_LEAVES = 10_000_000
MAX_GROWING_LEAVES = 2_500_000
MAX_TREE_GROUP_CELLS = 2**23
MAX_TREES_PER_GROUP = 25

# Gradients are rounded to multiples of this step so that double-precision sums are exact in any order.
QUANTISATION_STEP = 2.0**-20
GAIN_TOLERANCE = 1e-9
MAX_DELTA_STEP = 4.0


class TreeModel(NamedTuple):
    """A tree ensemble with the bin edges of its features. A forest has no ``first_margin`` and averages its trees."""

    edges: Sequence[np.ndarray]
    n_bins: int
    first_margin: float | None
    groves: list[TreeGroup]

    @property
    def n_trees(self) -> int:
        """The total number of trees."""
        return sum(group.n_trees for group in self.groves)

    def predict(self, features: np.ndarray) -> np.ndarray:
        return self.staged(features, [self.n_trees])[0]

    def staged(self, features: np.ndarray, tree_counts: Sequence[int]) -> np.ndarray:
        """Predict probabilities using the first n trees, for each n in the ascending ``tree_counts``."""
        binned = BinnedRows.of(to_bins(features, self.edges))
        sums = np.zeros((len(tree_counts), features.shape[1]))
        for group, offset in zip(
            self.groves, accumulate((group.n_trees for group in self.groves), initial=0)
        ):
            bounds = np.clip(np.array([0, *tree_counts]) - offset, 0, group.n_trees)
            for stage in np.flatnonzero(np.diff(bounds)):
                sums[stage] += group.margins(
                    binned, slice(bounds[stage], bounds[stage + 1])
                )
        sums = sums.cumsum(0)
        return (
            sums / np.c_[tree_counts]
            if self.first_margin is None
            else sigmoid(self.first_margin + sums)
        )

    def n_leaves(self) -> np.ndarray:
        """Return the leaf count of each tree."""
        return np.concatenate([group.n_leaves() for group in self.groves])

    @property
    def importances(self) -> np.ndarray:
        """Each feature's fraction of the total split gain."""
        levels = (level for group in self.groves for level in group.nodes())
        gains = sum(
            np.bincount(level["column"], level["gain"], len(self.edges))
            for level in levels
        )
        return gains / (gains.sum() or 1)


@dataclass(frozen=True, kw_only=True)
class TreeLearner(ABC):
    """Base class for histogram-based tree learners, with ``max_bins`` bins per feature, one of them for missing values.

    Histograms are aggregated over all rows. Only the bin edges are estimated from a sample, of about ``edge_rows``
    rows selected by a hash of ``row_id``.
    """

    max_bins: int = 32
    edge_rows: int = 20_000

    def __post_init__(self) -> None:
        if not (
            3 <= self.max_bins <= 256
            and 0 < self.subsample <= 1
            and min(self.n_trees, self.max_depth) >= 1
        ):
            raise ValueError(
                f"Trees need 3 to 256 bins, a share of the rows, and a number and depth from 1: {self}"
            )

    @staticmethod
    def train(training: TrainingRows, fits: Sequence[FitSpec]) -> list[TreeModel]:
        trainer, models = TreeTrainer(training, fits), []
        for fit_index, fit in enumerate(fits):
            edges = [
                trainer.views[fit_index].edges[column]
                for column in trainer.columns[fit_index]
            ]
            models.append(
                TreeModel(
                    edges,
                    fit.learner.max_bins,
                    trainer.recipes[fit_index].first_margin,
                    [],
                )
            )
        for fit_index, group in trainer.groves():
            models[fit_index].groves.append(group)
        return models

    @abstractmethod
    def recipe(self, fit: FitSpec, n_rows: int, n_positive: int) -> TrainingPlan:
        """Build the training plan for a fit, given its total and positive row counts."""

    def _groves(
        self, fit: FitSpec, trees_per_group: int, leaves_per_tree: int
    ) -> list[TreeGroup]:
        """Create the untrained tree groups. Scoring broadcasts the model, so its worst-case size is checked first."""
        if (n_leaves := self.n_trees * leaves_per_tree) > MAX_LEAVES:
            raise ValueError(
                f"A model of {n_leaves} leaves is too large to broadcast; grow fewer or smaller trees."
            )
        seed = fit.seed_for(0)
        offsets = range(0, self.n_trees, trees_per_group)
        return [
            TreeGroup(min(trees_per_group, self.n_trees - offset), seed << 32 | offset)
            for offset in offsets
        ]

    def _shape(self, fit: FitSpec, n_candidates: float) -> TreeParams:
        n_features = len(fit.inputs)
        return TreeParams(
            self.max_depth,
            self.max_bins,
            n_features,
            min(max(ceil(n_candidates), 1), n_features),
            self.subsample,
        )


@dataclass(frozen=True)
class Boosting(TreeLearner):
    """Newton boosting on the log loss, with each tree's output scaled by ``learning_rate``.

    Each boosting step grows ``1 / learning_rate`` trees in parallel, which differ by row sampling (``subsample``) and
    feature sampling (``column_share``). Steps are pipelined: each pass starts a new step and adds a level to those in
    progress, so a fit takes ``n_trees * learning_rate + max_depth`` passes. Splits and leaf values always use the
    margins of all completed steps. ``one_by_one`` trains the trees sequentially, which gives nearly the same model
    but costs one pass per tree level.

    Each child of a split needs a Hessian sum (of ``weight * p * (1 - p)``) of at least ``min_child_weight``, and at
    least ``min_leaf_rows`` times the node's mean Hessian. A split must reduce the total loss by more than ``gamma``.
    ``l1`` and ``l2`` regularise the leaf values.
    """

    n_trees: int = 400
    max_depth: int = 4
    learning_rate: float = 0.05
    positive_weight: float = 9.0
    subsample: float = 0.8
    column_share: float = 0.5
    min_leaf_rows: int = 0
    min_child_weight: float = 1.0
    gamma: float = 0.0
    l1: float = 0.0
    l2: float = 1.0
    one_by_one: bool = False

    @property
    def trees_per_step(self) -> int:
        """The number of trees that make up one full Newton step, or 1 when training sequentially."""
        return 1 if self.one_by_one else max(int(round(1 / self.learning_rate, 6)), 1)

    def recipe(self, fit: FitSpec, n_rows: int, n_positive: int) -> TrainingPlan:
        steps = self._groves(fit, self.trees_per_step, min(2**self.max_depth, n_rows))
        start_passes = [
            i * (self.max_depth if self.one_by_one else 1) for i in range(len(steps))
        ]
        base_margin = log(
            (self.positive_weight * n_positive + 0.5) / (n_rows - n_positive + 0.5)
        )
        return TrainingPlan(
            self._shape(fit, self.column_share * len(fit.inputs)),
            self._criterion(),
            steps,
            start_passes,
            base_margin,
        )

    def _criterion(self) -> _LogLoss:
        limits = (
            self.min_child_weight,
            self.min_leaf_rows,
            max(self.gamma, GAIN_TOLERANCE),
        )
        return _LogLoss(
            self.learning_rate,
            self.positive_weight,
            self.l1,
            max(self.l2, QUANTISATION_STEP),
            *limits,
        )


class _LogLoss(NamedTuple):
    """Split criterion based on the summed negative gradients and Hessians of the weighted log loss."""

    rate: float
    positive_weight: float
    l1: float
    l2: float
    least_weight: float
    least_rows: int
    least_gain: float

    @property
    def counts_rows(self) -> bool:
        return self.least_rows > 0

    def figures(self, labels: np.ndarray, margins: np.ndarray) -> np.ndarray:
        p = sigmoid(margins.astype(float))
        weights = np.where(labels, self.positive_weight, 1) / QUANTISATION_STEP
        return (
            np.rint(np.stack([weights * (labels - p), weights * p * (1 - p)], 1))
            * QUANTISATION_STEP
        ).view(complex)[:, 0]

    def _shrunk(self, neg_gradient: np.ndarray) -> np.ndarray:
        return (
            neg_gradient - neg_gradient.clip(-self.l1, self.l1)
            if self.l1
            else neg_gradient
        )

    def quality(self, neg_gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
        return np.square(self._shrunk(neg_gradient)) / (2 * (hessian + self.l2))

    def value(self, neg_gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
        return self.rate * (self._shrunk(neg_gradient) / (hessian + self.l2)).clip(
            -MAX_DELTA_STEP, MAX_DELTA_STEP
        )

    def least_size(self, hessian: np.ndarray, n_rows: np.ndarray) -> np.ndarray:
        return np.maximum(
            self.least_rows * hessian / np.maximum(n_rows, 1),
            max(self.least_weight, QUANTISATION_STEP),
        )

    def may_split(self, neg_gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
        """Keep every node active, so that all leaf values are computed at the last level from the latest margins."""
        return np.ones(hessian.shape, bool)


@dataclass(frozen=True)
class Forest(TreeLearner):
    """A random forest with balanced class weights, each tree trained on its own ``subsample`` of the rows.

    The default ``subsample`` is the expected fraction of distinct rows in a bootstrap sample. Each split considers
    ``split_inputs`` features, by default the square root of the feature count. The minimum leaf size is
    ``min_leaf_rows``, raised as needed to limit a tree to about ``max_leaves``, which bounds the model size on
    large tables.
    """

    n_trees: int = 500
    max_depth: int = 12
    min_leaf_rows: int = 3
    split_inputs: int | None = None
    subsample: float = 0.632
    max_leaves: int = 20_000

    def recipe(self, fit: FitSpec, n_rows: int, n_positive: int) -> TrainingPlan:
        params = self._shape(fit, self.split_inputs or sqrt(len(fit.inputs)))
        n_sampled = self.subsample * n_rows
        min_rows = max(self.min_leaf_rows, ceil(n_sampled / self.max_leaves), 1)
        n_leaves = max(min(2**self.max_depth, int(n_sampled / min_rows)), 1)
        group_size = min(
            max(
                MAX_TREE_GROUP_CELLS
                // (n_leaves * params.n_candidates * params.n_bins),
                1,
            ),
            MAX_TREES_PER_GROUP,
        )
        groups = self._groves(fit, group_size, n_leaves)
        start_passes = [
            i * group_size * n_leaves // MAX_GROWING_LEAVES * self.max_depth
            for i in range(len(groups))
        ]
        return TrainingPlan(
            params,
            _Gini(max(n_rows - n_positive, 1) / max(n_positive, 1), min_rows),
            groups,
            start_passes,
        )


class _Gini(NamedTuple):
    """Gini split criterion based on each node's positive and total row counts."""

    positive_weight: float
    least_rows: int
    least_gain: float = GAIN_TOLERANCE
    counts_rows: bool = False

    def figures(self, labels: np.ndarray, margins: None) -> np.ndarray:
        return labels.astype(np.complex64) + 1j

    def quality(self, n_positive: np.ndarray, n_total: np.ndarray) -> np.ndarray:
        return n_positive * self.value(n_positive, n_total)

    def value(self, n_positive: np.ndarray, n_total: np.ndarray) -> np.ndarray:
        return n_positive / np.maximum(
            n_positive + (n_total - n_positive) * (1 / self.positive_weight),
            GAIN_TOLERANCE,
        )

    def least_size(self, n_total: np.ndarray, n_rows: np.ndarray) -> np.ndarray:
        return np.full(n_total.shape, self.least_rows)

    def may_split(self, n_positive: np.ndarray, n_total: np.ndarray) -> np.ndarray:
        return (
            (n_total >= 2 * self.least_rows) & (0 < n_positive) & (n_positive < n_total)
        )

"""Feature binning, computed once for all fits that share the same training rows."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import replace
from typing import NamedTuple

import numpy as np

from foldwise.learning.fits import Block, FitSpec
from foldwise.learning.rows import TrainingRows
from foldwise.runtime import run_concurrently

MISSING_BIN = 0


def bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return the inclusive upper edge of each quantile bin except the last. ``n_bins`` includes ``MISSING_BIN``."""
    non_missing = np.sort(values[~np.isnan(values)])
    if len(distinct := np.unique(non_missing)) < n_bins:
        return distinct[:-1]
    return np.unique(
        non_missing[np.arange(1, n_bins - 1) * len(non_missing) // (n_bins - 1) - 1]
    )


def _bin_indices(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    return np.where(np.isnan(values), MISSING_BIN, 1 + edges.searchsorted(values))


def to_bins(features: np.ndarray, edges: Sequence[np.ndarray]) -> np.ndarray:
    """Convert an ``(n_features, n_rows)`` matrix to bin indices. The lowest bin is reserved for missing values."""
    return np.array(list(map(_bin_indices, features, edges)), np.uint8)


def _get_input_fill_values(fit: FitSpec) -> list[tuple[str, float | None]]:
    return list(zip(fit.inputs, fit.fill or [None] * len(fit.inputs)))


class TrainingView(NamedTuple):
    """Training rows shared by a group of fits. ``fit`` represents the group and uses the union of their features."""

    fit: FitSpec
    fit_nos: list[int]
    edges: list[np.ndarray]
    n_rows: int
    n_positive: int

    def columns(self, fit: FitSpec) -> list[int]:
        """Return the column indices of a fit's features within this view."""
        return list(
            map(_get_input_fill_values(self.fit).index, _get_input_fill_values(fit))
        )


class FineBins:
    """Bins built from the union of all views' edges. Each maps to one bin per view, so views can share them."""

    def __init__(self, views: Sequence[TrainingView]) -> None:
        edges_by_feature = defaultdict(list)
        for view in views:
            for name, view_edges in zip(view.fit.inputs, view.edges):
                edges_by_feature[name].append(view_edges)
        self._edges = {
            name: np.unique(np.concatenate(view_edges))
            for name, view_edges in edges_by_feature.items()
        }

    def of(self, block: Block) -> dict[str, np.ndarray]:
        """Return the block's fine bin indices for each feature, using the smallest sufficient dtype."""
        dtypes = {
            name: np.min_scalar_type(len(edges) + 1)
            for name, edges in self._edges.items()
        }
        return {
            name: _bin_indices(block[name], edges).astype(dtypes[name])
            for name, edges in self._edges.items()
        }

    def lookups(self, view: TrainingView) -> list[tuple[str, np.ndarray]]:
        """Return the feature name and a lookup table from fine bins to view bins for each column of the view."""
        lookups = []
        for (name, fill_value), edges in zip(
            _get_input_fill_values(view.fit), view.edges
        ):
            upper_bounds = np.array([fill_value, *self._edges[name], np.inf], float)
            lookups.append((name, _bin_indices(upper_bounds, edges).astype(np.uint8)))
        return lookups


def build_training_views(
    training: TrainingRows, fits: Sequence[FitSpec]
) -> list[TrainingView]:
    """Group tree learner fits by training rows and bin count, ordered by fold.

    Bin edges are computed only from each view's training rows to avoid leakage from the held-out fold.
    """
    groups = defaultdict(list)
    for fit_no, fit in sorted(enumerate(fits), key=lambda item: item[1].fold or 0):
        groups[fit.is_learned, fit.learner.max_bins].append(fit_no)
    merged_fits = []
    for fit_nos in groups.values():
        features, fill_values = zip(
            *dict.fromkeys(
                pair for i in fit_nos for pair in _get_input_fill_values(fits[i])
            )
        )
        merged_fits.append(replace(fits[fit_nos[0]], inputs=features, fill=fill_values))
    sample, class_sizes = run_concurrently(
        training.rows.sparkSession,
        lambda: training.sample(
            merged_fits, max(fit.learner.edge_rows for fit in fits)
        ),
        lambda: training.class_sizes(merged_fits),
    )
    return [
        TrainingView(
            fit,
            fit_nos,
            [
                bin_edges(values, fit.learner.max_bins)
                for values in fit.training_data(sample)[0]
            ],
            *sizes,
        )
        for fit, fit_nos, sizes in zip(merged_fits, groups.values(), class_sizes)
    ]

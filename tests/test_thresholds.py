"""Boundary-value tests for classification thresholds."""

import numpy as np
import pandas as pd
import pytest

from foldwise.operators import thresholds


def make_scored_rows(spark, stratum_sizes: dict[str, tuple[int, int]]):
    """Build scored rows from (n_rows, n_positive) per stratum, with each stratum separable at a different threshold."""
    records = [
        (
            stratum,
            int(row_idx < n_positive),
            0.2 * stratum_idx + (0.15 if row_idx < n_positive else 0.0999),
        )
        for stratum_idx, (stratum, (n_rows, n_positive)) in enumerate(
            stratum_sizes.items()
        )
        for row_idx in range(n_rows)
    ]
    return spark.createDataFrame(records, "stratum STRING, label INT, score DOUBLE")


@pytest.mark.parametrize("grid", [thresholds.FINE_GRID, thresholds.COARSE_GRID])
def test_boundary_scores_are_classified_correctly_at_every_threshold(spark, grid):
    grid_values = np.arange(grid.steps + 1) / grid.steps
    scores = np.concatenate(
        [grid_values, np.nextafter(grid_values, 0), np.nextafter(grid_values, 1)]
    )
    scores_df = spark.createDataFrame(
        pd.DataFrame({"model": "only", "label": 1, "score": scores})
    )
    curve = thresholds.threshold_curves(scores_df, ["model"], grid).collect()
    assert {row.threshold: row.tp for row in curve} == {
        threshold: (scores >= threshold).sum()
        for threshold in grid_values[grid.first : grid.last + 1]
    }


@pytest.mark.parametrize(
    "label, score", [(0, 0.9), (1, 0.0199)], ids=["no positives", "all below the grid"]
)
def test_fit_threshold_returns_default_when_all_f1_scores_are_zero(spark, label, score):
    assert (
        thresholds.fit_threshold(
            spark.createDataFrame([(label, score)] * 3, "label INT, score DOUBLE")
        )
        == 0.5
    )

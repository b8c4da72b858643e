"""Learning curves for boosted trees: loss, model size and F1 by tree count. Each model is trained only once."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from foldwise.functions.sql import to_aliased_columns
from foldwise.learning.fits import Block, FitSpec, TrainedModel
from foldwise.learning.trees import TreeModel
from foldwise.learning.validation import CrossValidation
from foldwise.runtime import run_concurrently, create_literal_df

MIN_PROBABILITY = 1e-15


class _TruncatedEnsemble(NamedTuple):
    model: TreeModel
    n_trees: int

    def predict(self, features: np.ndarray) -> np.ndarray:
        return self.model.staged(features, [self.n_trees])[0]


def _get_eval_tree_counts(fit: FitSpec, interval: int) -> list[int]:
    return [*range(interval, fit.learner.n_trees, interval), fit.learner.n_trees]


def _loss_sums(
    trained: TrainedModel, block: Block, tree_counts: Sequence[int]
) -> np.ndarray:
    """Return the total weight and the weighted log loss at each tree count, for training rows then held-out rows."""
    fit, sums = trained.fit, []
    for mask in (fit.training_rows(block), fit.held_out_rows(block)):
        is_positive = block[fit.label][mask] == 1
        p = trained.predictor.staged(fit.matrix(block, mask), tree_counts)
        weights = np.where(is_positive, fit.learner.positive_weight, 1.0)
        sums += [
            weights.sum(),
            *(
                -np.log(np.maximum(np.where(is_positive, p, 1 - p), MIN_PROBABILITY))
                @ weights
            ),
        ]
    return np.array(sums)


def learning_curves(
    cv: CrossValidation, boosters: Sequence[FitSpec], interval: int
) -> DataFrame:
    """Return one row per ``setting`` and ``n_trees``, evaluated every ``interval`` trees and after the final tree.

    ``n_leaves`` is summed across the fold models. ``train_loss`` and ``valid_loss`` are the class-weighted mean log
    loss on training and held-out rows, averaged over folds. ``f1`` is the best F1 on the pooled out-of-fold scores.
    """
    trained_models = cv.cross_fit(boosters)
    truncated_models = [
        TrainedModel(
            replace(fit, model=f"{n_trees} of {fit.model}"),
            _TruncatedEnsemble(model, n_trees),
        )
        for fit, model in trained_models
        for n_trees in _get_eval_tree_counts(fit, interval)
    ]
    totals, metrics = run_concurrently(
        cv.rows.sparkSession,
        lambda: cv.training.total(
            [fit for fit, _ in trained_models],
            trained_models,
            lambda trained, block: _loss_sums(
                trained, block, _get_eval_tree_counts(trained.fit, interval)
            ),
        ),
        lambda: cv.pooled_quality(truncated_models),
    )
    records = []
    for (fit, model), total in zip(trained_models, totals):
        n_leaves = model.n_leaves().cumsum().tolist()
        sums = total.reshape(2, -1)
        for n_trees, losses in zip(
            _get_eval_tree_counts(fit, interval), (sums[:, 1:] / sums[:, :1]).T.tolist()
        ):
            records.append(
                (
                    fit.model,
                    n_trees,
                    n_leaves[n_trees - 1],
                    *losses,
                    metrics[f"{n_trees} of {fit.model}"].f1,
                )
            )
    schema = "setting STRING, n_trees INT, n_leaves BIGINT, train_loss DOUBLE, valid_loss DOUBLE, f1 DOUBLE"
    loss_aggs = {
        name: f"avg(nanvl({name}, NULL))" for name in ("train_loss", "valid_loss")
    }
    per_fold_df = create_literal_df(cv.rows.sparkSession, records, schema)
    return per_fold_df.groupBy("setting", "n_trees").agg(
        *to_aliased_columns(n_leaves="sum(n_leaves)", **loss_aggs, f1="max(f1)")
    )

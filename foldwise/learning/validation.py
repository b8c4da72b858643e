"""Batch model training, scoring and evaluation with cross-validation."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.sql import (
    with_derived_columns,
    to_aliased_columns,
    over,
    quoted,
    text,
)
from foldwise.learning.fits import FitSpec, TrainedModel, as_block, get_required_columns
from foldwise.learning.growth import TreeTrainer
from foldwise.learning.rows import TrainingRows
from foldwise.learning.spark_ml import SparkMlModel
from foldwise.learning.trees import TreeLearner
from foldwise.operators import thresholds
from foldwise.operators.folds import SEED, fold_column, with_fold_columns
from foldwise.runtime import (
    run_concurrently,
    collect_summary,
    create_literal_df,
    materialize_summary,
    union_all,
)


class ThresholdMetrics(NamedTuple):
    """A model's best threshold on its pooled out-of-fold scores, and the F1 at that threshold."""

    threshold: float
    f1: float


def train_all(training: TrainingRows, fits: Sequence[FitSpec]) -> list[TrainedModel]:
    """Train ``fits`` in one batch per training function, running the batches concurrently."""
    fits_by_trainer = defaultdict(list)
    for fit in fits:
        fits_by_trainer[fit.learner.train].append(fit)
    results = run_concurrently(
        training.rows.sparkSession,
        *(partial(train, training, group) for train, group in fits_by_trainer.items()),
    )
    predictors = {
        train: iter(result) for train, result in zip(fits_by_trainer, results)
    }
    return [TrainedModel(fit, next(predictors[fit.learner.train])) for fit in fits]


def with_scores(rows: DataFrame, trained: Sequence[TrainedModel]) -> DataFrame:
    """Add a score column per model and repeat. A fit with a held-out fold scores only that fold's rows."""
    python_models = []
    for fit, predictor in trained:
        if isinstance(predictor, SparkMlModel):
            rows = predictor.fill_scores(rows, fit)
        else:
            python_models.append(TrainedModel(fit, predictor))
    if not python_models:
        return rows

    output_cols = list(dict.fromkeys(fit.score_column for fit, _ in python_models))
    required_cols = get_required_columns(
        [fit for fit, _ in python_models], rows.columns
    )

    @F.arrow_udf(", ".join(f"{quoted(name)} DOUBLE" for name in output_cols))
    def score_batch(batch: pa.Array) -> pa.Array:
        block = as_block(pa.RecordBatch.from_struct_array(batch))
        scores = {name: np.full(len(batch), np.nan) for name in output_cols}
        for fit, predictor in python_models:
            held_out = fit.held_out_rows(block)
            scores[fit.score_column][held_out] = predictor.predict(
                fit.matrix(block, held_out)
            )
        return pa.StructArray.from_arrays(
            [pa.array(values, from_pandas=True) for values in scores.values()],
            output_cols,
        )

    return rows.withColumn("_scores", score_batch(F.struct(*required_cols))).select(
        *rows.columns, "_scores.*"
    )


def importance_table(spark: SparkSession, trained: TrainedModel) -> DataFrame | None:
    """Return each feature's normalised importance and ``rank_no``, or ``None`` if the model has no importances."""
    features = trained.fit.inputs
    weights = trained.predictor.importances
    if weights is None:
        return None
    importances = sorted(
        zip(features, (weights / (weights.sum() or 1)).tolist()),
        key=lambda pair: (-pair[1], pair[0]),
    )
    records = [
        (name, importance, rank_no)
        for rank_no, (name, importance) in enumerate(importances, 1)
    ]
    return create_literal_df(
        spark, records, "feature STRING, importance DOUBLE, rank_no INT"
    )


def _score_long_format(rows: DataFrame, trained: Sequence[TrainedModel]) -> DataFrame:
    structs = dict.fromkeys(
        f"struct({text(fit.model)} AS model, {fit.repeat_no} AS repeat_no, "
        f"{fold_column(fit.repeat_no)} AS fold, {quoted(fit.score_column)} AS score)"
        for fit, _ in trained
    )
    return with_scores(rows, trained).selectExpr(
        "row_id", "label", f"inline(array({', '.join(structs)}))"
    )


def _get_threshold_metrics(
    best_thresholds_df: DataFrame,
) -> dict[str, ThresholdMetrics]:
    """Collect metrics keyed by model. A model with no scored rows gets the default threshold and an F1 of 0."""
    metrics = {
        row["model"]: ThresholdMetrics(row["threshold"], row["f1"])
        for row in collect_summary(best_thresholds_df).to_pylist()
    }
    return defaultdict(
        lambda: ThresholdMetrics(thresholds.DEFAULT_THRESHOLD, 0.0), metrics
    )


class CrossValidation:
    """Cross-validates any number of models on labelled rows that are assigned to folds and materialised once.

    ``rows`` must contain ``row_id``, ``label`` and the input features. An existing ``fold`` column is preserved.
    Each model is specified by a ``FitSpec`` without a fold.
    """

    def __init__(
        self,
        rows: DataFrame,
        repeats: int = 1,
        seed: int = SEED,
        derived: Mapping[str, str] | None = None,
    ) -> None:
        folded_df = (
            rows if "fold" in rows.columns else with_fold_columns(rows, repeats, seed)
        )
        self.seed = seed
        self.training = TrainingRows(folded_df, derived)
        self.rows = self.training.rows

    def _per_fold(self, models: Sequence[FitSpec], repeats: int = 1) -> list[FitSpec]:
        return [
            fit
            for model in models
            for fit in replace(model, seed=self.seed).per_fold(repeats)
        ]

    def cross_fit(
        self, models: Sequence[FitSpec], repeats: int = 1
    ) -> list[TrainedModel]:
        """Train every model once per held-out fold."""
        return train_all(self.training, self._per_fold(models, repeats))

    def cross_fit_and_refit(
        self, models: Sequence[FitSpec]
    ) -> tuple[list[TrainedModel], list[TrainedModel]]:
        """Return the results of ``cross_fit`` and ``refit``, sharing passes over the data."""
        full_fits = [replace(model, seed=self.seed) for model in models]
        trained = train_all(self.training, full_fits + self._per_fold(models))
        return trained[len(models) :], trained[: len(models)]

    def refit(self, models: Sequence[FitSpec]) -> list[TrainedModel]:
        """Train every model on all rows."""
        return train_all(
            self.training, [replace(model, seed=self.seed) for model in models]
        )

    def score_columns(self, trained: Sequence[TrainedModel]) -> DataFrame:
        """Return the rows with an out-of-fold score column per model and repeat."""
        return with_scores(self.rows, trained)

    def scores(self, trained: Sequence[TrainedModel]) -> DataFrame:
        """Return out-of-fold scores in long format: ``row_id``, ``label``, ``model``, ``repeat_no``, ``fold``, ``score``."""
        models_by_filter = defaultdict(list)
        for model in trained:
            models_by_filter[model.fit.is_scored].append(model)
        tasks = (
            partial(_score_long_format, self.rows.where(is_scored), group)
            for is_scored, group in models_by_filter.items()
        )
        return union_all(run_concurrently(self.rows.sparkSession, *tasks))

    def held_out_scores(self, models: Sequence[FitSpec], repeats: int = 1) -> DataFrame:
        """Train models for evaluation only and return their out-of-fold ``scores``."""
        return self.scores_of_fits(self._per_fold(models, repeats))

    def scores_of_fits(self, fits: Sequence[FitSpec]) -> DataFrame:
        """Like ``held_out_scores``, for fits with an explicit fold, seed and fill values. Trees score in the trainer."""
        tree_fits = [fit for fit in fits if isinstance(fit.learner, TreeLearner)]
        other_fits = [fit for fit in fits if not isinstance(fit.learner, TreeLearner)]
        tasks = (
            [lambda: self.scores(train_all(self.training, other_fits))]
            if other_fits
            else []
        )
        if tree_fits:
            tasks.append(
                lambda: TreeTrainer(self.training, tree_fits).held_out_scores()
            )
        return union_all(run_concurrently(self.rows.sparkSession, *tasks))

    def compare(
        self,
        models: Sequence[FitSpec],
        grid: thresholds.ThresholdGrid = thresholds.FINE_GRID,
    ) -> dict[str, ThresholdMetrics]:
        """Train models for evaluation only and return their ``pooled_quality``."""
        return _get_threshold_metrics(
            thresholds.best_thresholds(self.held_out_scores(models), ["model"], grid)
        )

    def pooled_quality(
        self,
        trained: Sequence[TrainedModel],
        grid: thresholds.ThresholdGrid = thresholds.FINE_GRID,
    ) -> dict[str, ThresholdMetrics]:
        """Return each model's best threshold and F1 over all its out-of-fold scores."""
        return _get_threshold_metrics(
            thresholds.best_thresholds(self.scores(trained), ["model"], grid)
        )

    def best_fold_f1(self, models: Sequence[FitSpec], repeats: int) -> DataFrame:
        """Return each model's ``f1_mean`` and ``f1_std``, using the best F1 at any threshold in each held-out fold."""
        fold_metrics_df = materialize_summary(
            thresholds.fold_f1(self.held_out_scores(models, repeats), ["model"])
        )
        return thresholds.collect_fold_metrics(
            fold_metrics_df, ["model"], "optimistic_f1"
        ).drop("fold_f1")

    def overfit_gaps(self, trained: Sequence[TrainedModel]) -> DataFrame:
        """Return held-out metrics, training F1 and the F1 ``gap`` per model and fold, at threshold 0.5."""
        all_row_scorers = [
            model.for_any_row(f"fit_{index}") for index, model in enumerate(trained)
        ]
        structs = ", ".join(
            f"struct({text(fit.model)} AS model, {fit.fold} AS fold, "
            f"{fold_column(fit.repeat_no)} = {fit.fold} AS held_out, fit_{index} AS score)"
            for index, (fit, _) in enumerate(trained)
        )
        scores_df = self.score_columns(all_row_scorers).selectExpr(
            "label", f"inline(array({structs}))"
        )
        metrics_df = thresholds.confusion_metrics(
            scores_df, ["model", "fold", "held_out"]
        ).repartition("model")
        held_out_df = with_derived_columns(
            metrics_df, train_f1=f"max(IF(held_out, 0D, f1)) {over(['model', 'fold'])}"
        ).where("held_out")
        model_window = over(
            ["model"],
            "fold",
            "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING",
        )
        return held_out_df.select(
            *(
                "model",
                "fold",
                "n_rows",
                "n_positive",
                "tp",
                "fp",
                "pos_precision",
                "pos_recall",
                "f1",
                "train_f1",
            ),
            *to_aliased_columns(
                gap="train_f1 - f1",
                f1_mean=f"avg(f1) {model_window}",
                f1_std=f"stddev_pop(f1) {model_window}",
            ),
        )

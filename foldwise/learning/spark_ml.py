"""Learner adapters for Spark ML estimators. Each fit reads all of its rows, and a job's fits run concurrently."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.ml import Estimator, Transformer
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.functions.sql import number, quoted
from foldwise.learning.fits import FitSpec, balanced_weights
from foldwise.learning.rows import TrainingRows
from foldwise.runtime import MAX_CONCURRENT_ACTIONS, run_concurrently

Scorer = Callable[[DataFrame], DataFrame]
"""Adds ``prediction``, the probability of label 1, to a DataFrame with a ``features`` column."""

LOWEST_DOUBLE = number(np.finfo(float).min)
# Concurrent boosters oversubscribe the cores by this factor, because some are always idle between passes.
TASKS_PER_CORE = 1.5


class InputAssembler(NamedTuple):
    """Assembles a fit's input columns into a feature vector of doubles.

    Spark ML does not support missing values, so nulls in the ``gappy`` columns are replaced with the lowest double.
    Each of these columns also gets a null indicator, so that a single split can separate nulls from all other values.
    """

    fit: FitSpec
    gappy: Sequence[str]

    def vector(self) -> Column:
        """Build the ``features`` vector column."""
        fills = zip(self.fit.inputs, self.fit.fill or [None] * len(self.fit.inputs))
        values = [
            f"coalesce(double({quoted(name)}), {number(fill)}, {LOWEST_DOUBLE})"
            for name, fill in fills
        ]
        elements = [
            *values,
            *(f"double({quoted(name)} IS NULL)" for name in self.gappy),
        ]
        type_indices = {
            "numeric": range(len(values)),
            "binary": range(len(values), len(elements)),
        }
        attributes = {
            attr_type: [{"idx": i} for i in indices]
            for attr_type, indices in type_indices.items()
            if indices
        }
        vector = array_to_vector(F.expr(f"array({', '.join(elements)})"))
        return vector.alias(
            "features",
            metadata={"ml_attr": {"num_attrs": len(elements), "attrs": attributes}},
        )

    def per_input(self, weights: np.ndarray) -> np.ndarray:
        """Sum the weights of the vector elements by source input column."""
        return np.bincount(
            [self.fit.inputs.index(name) for name in (*self.fit.inputs, *self.gappy)],
            weights,
        )


class SparkMlModel(NamedTuple):
    """A fitted model that scores in the JVM."""

    inputs: InputAssembler
    scorer: Scorer
    classifier: Transformer | None = None

    @classmethod
    def of_classifier(
        cls, assembler: InputAssembler, classifier: Transformer
    ) -> SparkMlModel:
        """Wrap a fitted classifier that outputs a ``probability`` vector."""

        def score(df: DataFrame) -> DataFrame:
            return classifier.transform(df).withColumn(
                "prediction", vector_to_array("probability")[1]
            )

        return cls(assembler, score, classifier)

    def fill_scores(self, df: DataFrame, fit: FitSpec) -> DataFrame:
        """Write predicted probabilities to the fit's score column for the rows matching ``fit.is_scored``."""
        other_cols = [quoted(name) for name in df.columns if name != fit.score_column]
        score_col = quoted(fit.score_column)
        existing_score = score_col if fit.score_column in df.columns else "NULL"
        scored_df = self.scorer(df.select("*", self.inputs.vector()))
        return scored_df.selectExpr(
            *other_cols,
            f"IF({fit.is_scored}, prediction, {existing_score}) AS {score_col}",
        )

    @property
    def importances(self) -> np.ndarray | None:
        weights = getattr(self.classifier, "featureImportances", None)
        return None if weights is None else self.inputs.per_input(weights.toArray())


class SparkMlLearner(ABC):
    """Base class for learners that run each fit as a separate Spark ML job."""

    @staticmethod
    def train(
        training: TrainingRows, fits: Sequence[FitSpec], core_fraction: float = 1.0
    ) -> list[SparkMlModel]:
        if not training.n_rows:
            raise ValueError("There are no rows to train on.")
        df = training.in_fixed_order(core_fraction)

        def fit_model(fit: FitSpec) -> SparkMlModel:
            assembler = InputAssembler(
                fit, [] if fit.fill else list(filter(training.has_gaps, fit.inputs))
            )
            label = F.expr(f"double({fit.label}) AS label")
            return fit.learner.fit(
                df.where(fit.is_learned).select("row_id", label, assembler.vector()),
                assembler,
            )

        return run_concurrently(
            df.sparkSession, *(partial(fit_model, fit) for fit in fits)
        )

    @abstractmethod
    def fit(self, train_df: DataFrame, assembler: InputAssembler) -> SparkMlModel:
        """Train one model on all of ``train_df``, which has ``row_id``, ``label`` and ``features`` columns."""


def with_class_weights(
    df: DataFrame, negative_weight: float, positive_weight: float
) -> DataFrame:
    """Add a ``weight`` column holding each row's class weight."""
    return df.selectExpr(
        "*",
        f"IF(label = 1, {number(positive_weight)}, {number(negative_weight)}) AS weight",
    )


def class_sizes(df: DataFrame) -> tuple[int, int]:
    """Return the total and positive row counts."""
    return tuple(df.selectExpr("count(*)", "count_if(label = 1)").first())


@dataclass(frozen=True)
class Classifier(SparkMlLearner):
    """Wraps any ``pyspark.ml`` classifier built by ``make(n_rows)``. Classes are balanced if it has a ``weightCol``."""

    make: Callable[[int], Estimator]

    def fit(self, train_df: DataFrame, assembler: InputAssembler) -> SparkMlModel:
        n_rows, n_positive = class_sizes(train_df)
        estimator = self.make(n_rows)
        params = {"weightCol": "weight", "seed": assembler.fit.seed}
        overrides = {
            estimator.getParam(name): value
            for name, value in params.items()
            if estimator.hasParam(name)
        }
        model = estimator.fit(
            with_class_weights(train_df, *balanced_weights(n_rows, n_positive)),
            overrides,
        )
        return SparkMlModel.of_classifier(assembler, model)


def logistic(c: float = 1.0) -> Classifier:
    """Build a learner for Spark's ``LogisticRegression`` with inverse regularisation strength ``c``.

    Spark averages the loss, so the equivalent ``regParam`` is inversely proportional to the row count.
    """
    return Classifier(
        lambda n_rows: LogisticRegression(
            regParam=1 / (c * n_rows), standardization=False
        )
    )


class _LightweightGBTModel(GBTClassificationModel):
    """Skips the per-tree wrappers that PySpark eagerly builds after fitting, which take longer than the fit itself."""

    trees = None


class _LightweightGBTClassifier(GBTClassifier):
    def _create_model(self, java_model) -> GBTClassificationModel:
        return _LightweightGBTModel(java_model)


@dataclass(frozen=True)
class GradientBoosted(SparkMlLearner):
    """Wraps Spark's ``GBTClassifier``, which uses gradient rather than Newton steps and one pass per tree level."""

    n_trees: int = 400
    max_depth: int = 4
    step_size: float = 0.05
    positive_weight: float = 9.0
    subsample: float = 0.8
    column_share: float = 0.5
    min_leaf_rows: int = 10

    @staticmethod
    def train(
        training: TrainingRows, fits: Sequence[FitSpec], core_fraction: float = 1.0
    ) -> list[SparkMlModel]:
        """Train the fits concurrently, dividing the cores between them.

        If each fit used every core, task launch overhead would dominate its thousands of short passes.
        Spark samples a tree's rows per partition, so the samples depend on the number of cores and fits.
        """
        concurrency = min(max(len(fits), 1), MAX_CONCURRENT_ACTIONS)
        return SparkMlLearner.train(
            training, fits, core_fraction * TASKS_PER_CORE / concurrency
        )

    def fit(self, train_df: DataFrame, assembler: InputAssembler) -> SparkMlModel:
        booster = _LightweightGBTClassifier(
            maxIter=self.n_trees,
            maxDepth=self.max_depth,
            stepSize=self.step_size,
            subsamplingRate=self.subsample,
            featureSubsetStrategy=str(float(self.column_share)),
            minInstancesPerNode=self.min_leaf_rows,
            weightCol="weight",
            seed=assembler.fit.seed,
        )
        return SparkMlModel.of_classifier(
            assembler,
            booster.fit(with_class_weights(train_df, 1, self.positive_weight)),
        )


@dataclass(frozen=True)
class Isotonic(SparkMlLearner):
    """Isotonic (non-decreasing) regression on one feature. Scores are null if the training data has only one class."""

    def fit(self, train_df: DataFrame, assembler: InputAssembler) -> SparkMlModel:
        grouped = train_df.groupBy(vector_to_array("features").alias("value"))
        points_df = grouped.agg(
            F.avg("label").alias("label"), F.count("*").alias("weight")
        )
        model = IsotonicRegression(weightCol="weight").fit(
            points_df.withColumn("features", array_to_vector("value"))
        )
        if set(model.predictions.toArray()) in (set(), {0}, {1}):
            return SparkMlModel(
                assembler, lambda df: df.selectExpr("*", "double(NULL) AS prediction")
            )
        return SparkMlModel(assembler, model.transform)

"""Preprocessing variants for heavy tails and missing values, fitted for each fold on the other folds.

The rows are materialised once. Each variant needs only a few statistics, which are applied as one expression per fold.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import product

from pyspark.sql import DataFrame

from foldwise.functions.features import (
    FEATURES,
    MISSING_FLAGS,
    FEATURE_TRANSFORMS,
    HEAVY_TAILED_FEATURES,
    INFORMATIVE_NULL_FEATURES,
    resolve_feature_expr,
    signed_log,
)
from foldwise.functions.sql import number
from foldwise.learning.fits import FitSpec, Learner
from foldwise.learning.least_squares import LeastSquares
from foldwise.learning.rows import TrainingRows
from foldwise.learning.validation import train_all, with_scores
from foldwise.operators import preparation
from foldwise.operators.folds import N_FOLDS
from foldwise.operators.ordering import MEDIAN
from foldwise.operators.preparation import PerFoldExprs, replicate_per_fold

TAIL_TREATMENTS = ("kept", "winsorised", "signed_log")
IMPUTATIONS = ("median", "median_flags", "regression")
VARIANTS = {
    f"{tail_treatment}_{imputation}": (tail_treatment, imputation)
    for tail_treatment, imputation in product(TAIL_TREATMENTS, IMPUTATIONS)
}

CLIP_QUANTILES = {"low": Fraction(1, 100), "high": Fraction(99, 100)}


def _treated_column_name(feature: str, tail_treatment: str) -> str:
    return (
        f"{feature}_{tail_treatment}" if feature in HEAVY_TAILED_FEATURES else feature
    )


def _guessed(feature: str, tail_treatment: str) -> str:
    return f"{feature}_{tail_treatment}_guessed"


def _flatten_fold_columns(fold_exprs: PerFoldExprs) -> dict[str, str]:
    return {
        f"{name}_{fold}": expr
        for name, exprs in fold_exprs.items()
        for fold, expr in enumerate(exprs)
    }


def _per_fold(
    name: str, learner: Learner, inputs: Sequence[str], label: str | None = None
) -> list[FitSpec]:
    """Build one fit per fold, using the fold-specific columns for the inputs and, if given, the ``label``."""
    return [
        FitSpec(
            name,
            learner,
            tuple(f"{feature}_{fold}" for feature in inputs),
            fold,
            label=f"{label}_{fold}" if label else "label",
        )
        for fold in range(N_FOLDS)
    ]


def _apply_tail_treatments(df: DataFrame) -> PerFoldExprs:
    clipped = preparation.transform_by_fold(
        df,
        replicate_per_fold(HEAVY_TAILED_FEATURES),
        CLIP_QUANTILES,
        preparation.CLIP_TEMPLATE,
    )
    treated = replicate_per_fold(
        [feature for feature in FEATURES if feature not in HEAVY_TAILED_FEATURES]
    )
    for feature in HEAVY_TAILED_FEATURES:
        treatment_exprs = (
            [feature] * N_FOLDS,
            clipped[feature],
            [signed_log(feature)] * N_FOLDS,
        )
        treated |= {
            _treated_column_name(feature, tail_treatment): exprs
            for tail_treatment, exprs in zip(TAIL_TREATMENTS, treatment_exprs)
        }
    return treated


def _impute_by_regression(
    training: TrainingRows, treated: PerFoldExprs, median_imputed: PerFoldExprs
) -> PerFoldExprs:
    covariates = [
        feature for feature in FEATURES if feature not in INFORMATIVE_NULL_FEATURES
    ]
    targets = {
        _guessed(feature, tail_treatment): treated[
            _treated_column_name(feature, tail_treatment)
        ]
        for feature in INFORMATIVE_NULL_FEATURES
        for tail_treatment in TAIL_TREATMENTS
    }
    fits = []
    for feature, tail_treatment in product(INFORMATIVE_NULL_FEATURES, TAIL_TREATMENTS):
        name = _guessed(feature, tail_treatment)
        fits += _per_fold(
            name,
            LeastSquares(),
            [
                _treated_column_name(covariate, tail_treatment)
                for covariate in covariates
            ],
            label=name,
        )
    columns = _flatten_fold_columns(median_imputed | targets)
    imputed = {name: [] for name in targets}
    for fit, linear_model in train_all(training.deriving(columns), fits):
        terms = " + ".join(
            f"{number(slope)} * {columns[feature]}"
            for slope, feature in zip(linear_model.slopes, fit.inputs)
        )
        imputed[fit.model].append(
            f"coalesce({columns[fit.label]}, {number(linear_model.intercept)} + {terms})"
        )
    return imputed


def _get_variant_inputs(tail_treatment: str, imputation: str) -> list[str]:
    regression_targets = INFORMATIVE_NULL_FEATURES if imputation == "regression" else ()
    feature_cols = (
        (
            _guessed(feature, tail_treatment)
            if feature in regression_targets
            else _treated_column_name(feature, tail_treatment)
        )
        for feature in FEATURES
    )
    return [
        *feature_cols,
        *(MISSING_FLAGS if imputation == "median_flags" else ()),
        "f12_sq",
    ]


def score_variants(
    training: TrainingRows, learner: Learner, variants: Mapping[str, tuple] = VARIANTS
) -> DataFrame:
    """Return ``row_id``, ``label`` and an out-of-fold score column per variant, with robust scaling on all inputs."""
    treated = _apply_tail_treatments(training.rows)
    median_imputed = preparation.transform_by_fold(
        training.rows, treated, MEDIAN, preparation.IMPUTE_OR_ZERO_TEMPLATE
    )
    derived = {
        flag: [resolve_feature_expr(flag)] * N_FOLDS for flag in MISSING_FLAGS
    } | {"f12_sq": list(map(FEATURE_TRANSFORMS["sq"], median_imputed["f12"]))}
    unscaled = (
        median_imputed
        | _impute_by_regression(training, treated, median_imputed)
        | derived
    )
    prepared = training.deriving(
        _flatten_fold_columns(preparation.robust_scale_by_fold(training.rows, unscaled))
    )
    fits = [
        fit
        for name, variant in variants.items()
        for fit in _per_fold(name, learner, _get_variant_inputs(*variant))
    ]
    return with_scores(prepared.rows, train_all(prepared, fits)).select(
        "row_id", "label", *variants
    )

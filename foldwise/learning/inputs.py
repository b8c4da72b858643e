"""Model input preparation: imputed feature columns, plus scaled copies for the learners that need them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from foldwise.functions.sql import with_derived_columns
from foldwise.learning.fits import FitSpec, Learner
from foldwise.learning.settings import scale_learner
from foldwise.learning.trees import TreeLearner
from foldwise.operators.preparation import (
    build_imputed_inputs,
    fit_robust_scales,
    rescale,
)

SCALED = "_scaled"
IS_LABELLED = "label IS NOT NULL"


def prepare_model_inputs(
    df: DataFrame, input_cols: Sequence[str], passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Select ``row_id``, ``label``, ``passthrough_cols`` and the inputs, imputing inputs from the labelled rows.

    An all-null input column is filled with 0.
    """
    imputed_df = build_imputed_inputs(
        df, input_cols, ["row_id", "label", *passthrough_cols]
    )
    return with_derived_columns(
        imputed_df, **{name: f"coalesce({name}, 0)" for name in input_cols}
    )


def with_scaled_copies(df: DataFrame, input_cols: Sequence[str]) -> DataFrame:
    """Add a robust-scaled copy of each input column, fitting the scales on the labelled rows."""
    return rescale(
        df,
        input_cols,
        fit_robust_scales(df.where(IS_LABELLED), input_cols),
        suffix=SCALED,
    )


def build_fit_specs(
    input_cols: Sequence[str], learners: Mapping[str, Learner], budget: float = 1.0
) -> list[FitSpec]:
    """Build one fit spec per learner. Tree learners use the unscaled inputs; all others use the scaled copies."""
    scaled_cols = tuple(name + SCALED for name in input_cols)
    return [
        FitSpec(
            name,
            scale_learner(learner, budget),
            tuple(input_cols) if isinstance(learner, TreeLearner) else scaled_cols,
        )
        for name, learner in learners.items()
    ]

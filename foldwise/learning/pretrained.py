"""Batch encoding of rows with a pretrained tabular network."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from foldwise.functions.features import FINAL_INPUTS, RAW_INPUTS
from foldwise.learning.fits import FitSpec
from foldwise.learning.inputs import IS_LABELLED
from foldwise.learning.logistic import Logistic
from foldwise.learning.projection import Stage
from foldwise.operators.preparation import (
    RESCALE_TEMPLATE,
    build_transform_exprs,
    fit_standard_scales,
)

INPUT_SETS = {"engineered": FINAL_INPUTS, "raw": RAW_INPUTS}


def choose_checkpoint(
    checkpoints_df: DataFrame, input_set: str, checkpoint_id: int | None = None
) -> Row:
    """Return the checkpoint for ``input_set`` with the given id, or the latest one if no id is given."""
    matching_df = checkpoints_df.where(F.col("input_set") == input_set)
    if checkpoint_id is not None:
        matching_df = matching_df.where(F.col("checkpoint_id") == checkpoint_id)
    if (checkpoint := matching_df.orderBy(F.desc("checkpoint_id")).first()) is None:
        raise ValueError(
            f"network_weights holds no such checkpoint for the {input_set} inputs"
        )
    return checkpoint


def _apply_layer(
    inputs: np.ndarray, weights: list[float], biases: list[float]
) -> np.ndarray:
    """Compute a dense layer's tanh activations, with shape ``(n_units, n_rows)``.

    Avoids matrix multiplication, whose rounding can depend on a row's position in the batch.
    """
    sums = np.repeat(np.c_[biases], inputs.shape[1], axis=1)
    for unit_sums, unit_weights in zip(
        sums, np.reshape(weights, (len(biases), len(inputs)))
    ):
        for weight, values in zip(unit_weights, inputs):
            unit_sums += weight * values
    return np.tanh(sums, out=sums)


class Encoder(Stage):
    """Feeds the ``inputs`` expressions through ``layers`` (weights and biases) and adds the output columns ``units``."""

    def _transform(self, df: DataFrame) -> DataFrame:
        layers = self.setting("layers")
        output_cols = self.setting("units")

        @F.arrow_udf(", ".join(f"{name} DOUBLE" for name in output_cols))
        def encode(batch: pa.Array) -> pa.Array:
            activations = np.array(
                [column.to_numpy(zero_copy_only=False) for column in batch.flatten()],
                float,
            )
            for layer in layers:
                activations = _apply_layer(activations, *layer)
            return pa.StructArray.from_arrays(list(activations), output_cols)

        input_struct = F.struct(*map(F.expr, self.setting("inputs")))
        return (
            df.withColumn("_units", encode(input_struct))
            .select("*", "_units.*")
            .drop("_units")
        )


def fit_encoder(df: DataFrame, checkpoint: Row) -> tuple[Encoder, FitSpec]:
    """Return an encoder that outputs the network's last layer, and the ``tab`` fit spec for a logistic head on it.

    ``df`` must contain the checkpoint's input columns. These are standardised using statistics from the labelled
    rows, and nulls are then replaced with 0.
    """
    input_cols = INPUT_SETS[checkpoint.input_set]
    scales = fit_standard_scales(df.where(IS_LABELLED), input_cols)
    scaled_exprs = build_transform_exprs(
        input_cols, scales, f"coalesce({RESCALE_TEMPLATE}, 0D)"
    ).values()
    layers = [
        [
            list(map(float, checkpoint[f"{param}_{i}"]))
            for param in ("weights", "biases")
        ]
        for i in (1, 2)
    ]
    output_cols = [f"unit_{i}" for i in range(len(checkpoint.biases_2))]
    return Encoder(
        inputs=list(scaled_exprs), layers=layers, units=output_cols
    ), FitSpec("tab", Logistic(), tuple(output_cols))

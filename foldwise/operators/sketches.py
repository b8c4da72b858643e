"""KLL quantile sketches. They are serialised as binary, so they can be persisted and merged later in any order."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame

from foldwise.functions.sql import (
    to_aliased_columns,
    double_array_literal,
    quoted,
    text,
)

# Maximum sketches per group that a task merges at either aggregation level, for up to a million input splits.
FAN_IN = 1024

# A sketch of size k has a rank error of about 1 / k, which exceeds 2.9 / k with probability below 1%.
SIZE_PER_ACCURACY = 4
MAX_SIZE = 65_535


def _sketch_size(accuracy: float) -> int:
    return min(max(ceil(SIZE_PER_ACCURACY * accuracy), 8), MAX_SIZE)


def sketch_agg(value: str, accuracy: float) -> str:
    """Return a SQL aggregate that sketches the non-null values with a rank error of ``1 / accuracy``."""
    return f"kll_sketch_agg_double(double({value}), {_sketch_size(accuracy)})"


def merge_sketches_agg(sketch: str, accuracy: float) -> str:
    """Return a SQL aggregate that merges a column of sketches into one."""
    return f"kll_merge_agg_double({sketch}, {_sketch_size(accuracy)})"


def n_values(sketch: str) -> str:
    """Return a SQL expression for the exact number of values a sketch summarises."""
    return f"kll_sketch_get_n_double({sketch})"


def quantiles(sketch: str, probabilities: Sequence[float]) -> str:
    """Return SQL for a sketch's quantile array, or null if it is empty. Quantiles 0 and 1 may not be the min and max."""
    return f"IF({n_values(sketch)} > 0, kll_sketch_get_quantile_double({sketch}, {double_array_literal(probabilities)}), NULL)"


def column_sketches(
    df: DataFrame, columns: Sequence[str], accuracy: float, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute the ``sketch`` and exact ``lowest`` and ``highest`` values for each group and column (``feature``)."""
    summary_exprs = ", ".join(
        f"struct({text(name)} AS feature, {sketch_agg(column, accuracy)} AS sketch, "
        f"double(min({column})) AS lowest, double(max({column})) AS highest)"
        for name, column in zip(columns, map(quoted, columns))
    )
    bucketed = df.selectExpr(
        *map(quoted, {*keys, *columns}), f"spark_partition_id() DIV {FAN_IN} AS _merger"
    )
    partial_sketches = bucketed.groupBy(*keys, "_merger").agg(
        *to_aliased_columns(_columns=f"array({summary_exprs})")
    )
    return (
        partial_sketches.selectExpr(*keys, "inline(_columns)")
        .groupBy(*keys, "feature")
        .agg(
            *to_aliased_columns(
                sketch=merge_sketches_agg("sketch", accuracy),
                lowest="min(lowest)",
                highest="max(highest)",
            )
        )
    )

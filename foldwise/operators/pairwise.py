"""Pairwise column correlations, each computed over the rows where both columns are non-null.

Only columns are paired, never rows. Each partition aggregates its rows into a few small matrices,
so the per-row work is a matrix product and only the partial aggregates are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from foldwise.functions.sql import (
    with_derived_columns,
    to_aliased_columns,
    number,
    quoted,
    text,
)
from foldwise.operators.ordering import unpivot_columns
from foldwise.runtime import collect_summary

# For each ordered pair (a, b): the statistics of a where b is also non-null, and the aggregate that merges each.
_MOMENT_AGGS = {
    "n": "sum",
    "total": "sum",
    "squares": "sum",
    "products": "sum",
    "lowest": "min",
    "highest": "max",
}
_COMBINERS = {"sum": np.add, "min": np.fmin, "max": np.fmax}


def _compute_moment_matrices(centered: np.ndarray) -> list[np.ndarray]:
    present = ~np.isnan(centered)
    mask = present.astype(float)
    values = np.where(present, centered, 0.0)
    mins, maxs = np.empty((2, mask.shape[1], mask.shape[1]))
    for b in range(mask.shape[1]):
        rows_with_b = centered[present[:, b]]
        mins[:, b] = np.fmin.reduce(rows_with_b, initial=np.inf)
        maxs[:, b] = np.fmax.reduce(rows_with_b, initial=-np.inf)
    return [
        mask.T @ mask,
        values.T @ mask,
        (values * values).T @ mask,
        values.T @ values,
        mins,
        maxs,
    ]


def pairwise_moments(
    df: DataFrame,
    columns: Sequence[str],
    key: str | None = None,
    summary: DataFrame | None = None,
) -> DataFrame:
    """Compute ``n_pairs``, ``mean_a``, ``mean_b``, ``covariance`` and ``r`` for each pair of columns.

    ``column_a`` precedes ``column_b`` in ``columns``. ``key`` is an optional low-cardinality string column to
    group by. Column means come from ``summary`` (a ``feature_summary``) if given, otherwise from an extra scan.
    Centering on the means keeps ``r`` numerically stable for columns whose values are far from zero.
    """
    columns, keys = list(columns), [key] if key else []
    group_expr = f"{quoted(key) if key else text('all')} AS _group"
    keyed_df = df.selectExpr(group_expr, *map(quoted, columns))
    if summary is None:
        summary = (
            unpivot_columns(df, columns, keys)
            .groupBy(*keys, "feature")
            .agg(*to_aliased_columns(mean="avg(value)"))
        )
    mean_rows = collect_summary(
        summary.selectExpr(group_expr, "feature", "coalesce(mean, 0D) AS mean")
    ).to_pylist()
    means = {(row["_group"], row["feature"]): row["mean"] for row in mean_rows}
    centers = {
        group: np.array([means[group, name] for name in columns])
        for group in {group for group, _ in means}
    }

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        group_moments = {}
        for batch in batches:
            values = np.column_stack(
                [batch[name].to_numpy(zero_copy_only=False) for name in columns]
            ).astype(float)
            groups = batch["_group"].dictionary_encode()
            for code, group in enumerate(groups.dictionary.to_pylist()):
                partial = _compute_moment_matrices(
                    values[groups.indices.to_numpy() == code] - centers[group]
                )
                if group in group_moments:
                    partial = [
                        _COMBINERS[agg](old, new)
                        for agg, old, new in zip(
                            _MOMENT_AGGS.values(), group_moments[group], partial
                        )
                    ]
                group_moments[group] = partial
        a, b = np.triu_indices(len(columns), 1)
        for group, matrices in group_moments.items():
            pairs = {"_group": [group] * len(a)}
            for side, side_idx, other_idx in (("a", a, b), ("b", b, a)):
                pairs |= {
                    f"column_{side}": np.take(columns, side_idx),
                    f"center_{side}": centers[group][side_idx],
                }
                pairs |= {
                    f"{stat}_{side}": matrix[side_idx, other_idx]
                    for stat, matrix in zip(_MOMENT_AGGS, matrices)
                }
            yield pa.RecordBatch.from_pydict(pairs)

    field_templates = [
        "column_{0} STRING",
        "center_{0} DOUBLE",
        *(f"{stat}_{{0}} DOUBLE" for stat in _MOMENT_AGGS),
    ]
    schema = ", ".join(
        [
            "_group STRING",
            *(field.format(side) for side in "ab" for field in field_templates),
        ]
    )
    totals_df = (
        keyed_df.mapInArrow(aggregate_partition, schema)
        .groupBy("_group", "column_a", "column_b", "center_a", "center_b")
        .agg(
            *to_aliased_columns(
                **{
                    f"{name}_{side}": f"{agg}({name}_{side})"
                    for name, agg in _MOMENT_AGGS.items()
                    for side in "ab"
                }
            )
        )
        .where("n_a > 0")
    )
    moments_df = with_derived_columns(
        totals_df,
        n_pairs="bigint(n_a)",
        mean_a="center_a + total_a / n_a",
        mean_b="center_b + total_b / n_a",
        covariance="(products_a - total_a * total_b / n_a) / n_a",
        spread="sqrt(squares_a - total_a * total_a / n_a) * sqrt(squares_b - total_b * total_b / n_a) / n_a",
        r="IF(lowest_a < highest_a AND lowest_b < highest_b, nanvl(try_divide(covariance, spread), NULL), NULL)",
    )
    key_columns = to_aliased_columns(**{key: "_group"}) if key else []
    return moments_df.select(
        *key_columns,
        "column_a",
        "column_b",
        "n_pairs",
        "mean_a",
        "mean_b",
        "covariance",
        "r",
    )


def find_correlated_pairs(
    df: DataFrame,
    features: Sequence[str],
    key: str | None = None,
    threshold: float = 0.3,
    summary: DataFrame | None = None,
) -> DataFrame:
    """Return redundant feature pairs: those whose absolute correlation exceeds ``threshold``."""
    correlated_df = pairwise_moments(df, sorted(features), key, summary).where(
        f"abs(r) > {number(threshold)}"
    )
    renamed_df = correlated_df.withColumnsRenamed(
        {"column_a": "feature_a", "column_b": "feature_b"}
    )
    return renamed_df.drop("mean_a", "mean_b", "covariance")

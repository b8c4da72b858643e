"""Feature preprocessing: derive, impute and scale model inputs.

``fit_*`` functions compute a few statistics per column from the given rows. Applying them is a plain
projection, so statistics fitted on training rows can be applied to exam (test) rows without data leakage.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.functions.features import (
    resolve_feature_expr,
    missing_flag,
    missing_mask,
    signed_log,
)
from foldwise.functions.sql import (
    with_derived_columns,
    format_column_list,
    to_aliased_columns,
    number,
    quoted,
    text,
)
from foldwise.functions.statistics import is_non_constant
from foldwise.operators.folds import N_FOLDS
from foldwise.operators.ordering import (
    MEDIAN,
    QUARTILES,
    exact_quantiles,
    unpivot_columns,
    training_fold_quantiles,
)
from foldwise.operators.profile import IS_HEAVY_TAILED, feature_summary
from foldwise.runtime import collect_summary, materialize_summary

# SQL transform templates: ``{x}`` is the column, and the other placeholders are its fitted statistics.
IMPUTE_TEMPLATE = "coalesce({x}, {median})"
IMPUTE_OR_ZERO_TEMPLATE = "coalesce({x}, {median}, 0D)"
CLIP_TEMPLATE = (
    "CASE WHEN {x} < {low} THEN {low} WHEN {x} > {high} THEN {high} ELSE {x} END"
)
RESCALE_TEMPLATE = "({x} - {center}) / IF({spread} = 0, 1D, {spread})"

PerFoldExprs = dict[str, Sequence[str]]
"""Maps each input name to its SQL expressions, one per held-out fold, in fold order."""


def build_inputs(
    df: DataFrame, inputs: Sequence[str], passthrough: Sequence[str] = ()
) -> DataFrame:
    """Select the ``passthrough`` columns followed by the named inputs; see ``functions.features`` for the names."""
    return df.selectExpr(
        *passthrough, *(f"{resolve_feature_expr(name)} AS {name}" for name in inputs)
    )


def get_continuous_inputs(df: DataFrame, inputs: Sequence[str]) -> list[str]:
    """Return the double-typed inputs. Unlike flags and counts, these can have missing values."""
    return [name for name, dtype in df.dtypes if name in inputs and dtype == "double"]


def fit_medians(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Compute the exact per-group ``median`` of every ``feature`` that has non-null values."""
    return materialize_summary(exact_quantiles(df, columns, MEDIAN, keys))


def fit_fold_medians(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the training-fold medians for each held-out ``fold``."""
    return materialize_summary(
        training_fold_quantiles(df, replicate_per_fold(columns), MEDIAN)
    )


def replicate_per_fold(columns: Sequence[str]) -> PerFoldExprs:
    """Return per-fold expressions that select each column unchanged."""
    return {name: [quoted(name)] * N_FOLDS for name in columns}


def fit_fold_fill_values(
    df: DataFrame, columns: Sequence[str]
) -> list[tuple[float, ...]]:
    """Return each column's training-fold median per held-out fold, or 0 if all training values are null."""
    medians = {
        (row["fold"], row["feature"]): row["median"]
        for row in fit_fold_medians(df, columns).collect()
    }
    return [
        tuple(medians.get((fold, name), 0.0) for name in columns)
        for fold in range(N_FOLDS)
    ]


def transform_by_fold(
    df: DataFrame,
    inputs: PerFoldExprs,
    quantiles: Mapping[str, Fraction],
    template: str,
) -> PerFoldExprs:
    """Wrap each per-fold expression in ``template``, substituting its training-fold quantiles."""
    quantile_rows = collect_summary(
        training_fold_quantiles(df, inputs, quantiles)
    ).to_pylist()
    quantile_lookup = {(row["feature"], row["fold"]): row for row in quantile_rows}

    def get_quantile_literals(name: str, fold: int) -> dict[str, str]:
        return {
            quantile: number(quantile_lookup.get((name, fold), {}).get(quantile))
            for quantile in quantiles
        }

    return {
        name: [
            template.format(x=f"({expr})", **get_quantile_literals(name, fold))
            for fold, expr in enumerate(fold_exprs)
        ]
        for name, fold_exprs in inputs.items()
    }


def robust_scale_by_fold(df: DataFrame, inputs: PerFoldExprs) -> PerFoldExprs:
    """Scale each per-fold expression using its training-fold median and interquartile range."""
    return transform_by_fold(
        df,
        inputs,
        QUARTILES,
        RESCALE_TEMPLATE.format(x="{x}", center="{median}", spread="({q3} - {q1})"),
    )


def build_transform_exprs(
    columns: Sequence[str], stats_df: DataFrame, template: str, suffix: str = ""
) -> dict[str, str]:
    """Render ``template`` for each column with its statistics as literals, keyed by column name plus ``suffix``."""
    stats_by_feature = {
        row["feature"]: row for row in collect_summary(stats_df).to_pylist()
    }
    exprs = {}
    for name in columns:
        literals = {
            stat: number(stats_by_feature.get(name, {}).get(stat))
            for stat in _template_stat_columns(stats_df, template)
        }
        exprs[name + suffix] = template.format(x=quoted(name), **literals)
    return exprs


def _template_stat_columns(stats_df: DataFrame, template: str) -> list[str]:
    return [name for name in stats_df.columns if f"{{{name}}}" in template]


def _apply_template(
    df: DataFrame,
    columns: Sequence[str],
    stats_df: DataFrame,
    template: str,
    keys: Sequence[str] = (),
    suffix: str = "",
) -> DataFrame:
    """Apply ``template`` to each column using the statistics in ``stats_df`` for the row's group."""
    if not keys:
        return with_derived_columns(
            df, **build_transform_exprs(columns, stats_df, template, suffix)
        )
    stat_names = _template_stat_columns(stats_df, template)
    array_exprs = {}
    for stat in stat_names:
        pivot_exprs = (
            f"max(IF(feature = {text(column)}, {stat}, NULL))" for column in columns
        )
        array_exprs[f"_{stat}"] = f"array({', '.join(pivot_exprs)})"
    group_stats_df = stats_df.groupBy(*keys).agg(*to_aliased_columns(**array_exprs))
    df = df.join(F.broadcast(group_stats_df), list(keys), "left").select(
        *df.columns, *array_exprs
    )
    stat_refs = [
        {stat: f"_{stat}[{index}]" for stat in stat_names}
        for index in range(len(columns))
    ]
    exprs = {
        column + suffix: template.format(x=quoted(column), **refs)
        for column, refs in zip(columns, stat_refs)
    }
    return with_derived_columns(df, **exprs).drop(*array_exprs)


def impute_missing(
    df: DataFrame,
    columns: Sequence[str],
    medians_df: DataFrame,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Replace nulls with the median of the row's group. Values stay null where no median is available."""
    return _apply_template(df, columns, medians_df, IMPUTE_TEMPLATE, keys)


def fit_robust_scales(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Compute the median (``center``) and interquartile range (``spread``), which are robust to heavy tails."""
    quartiles_df = exact_quantiles(df, columns, QUARTILES, keys)
    return quartiles_df.selectExpr(
        *keys, "feature", "median AS center", "q3 - q1 AS spread"
    )


def fit_standard_scales(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the mean (``center``) and population standard deviation (``spread``)."""
    has_variance = is_non_constant("value")
    aggs = to_aliased_columns(
        center=f"IF({has_variance}, avg(value), min(value))",
        spread=f"IF({has_variance}, stddev_pop(value), 0D)",
    )
    return unpivot_columns(df, columns).groupBy("feature").agg(*aggs)


def rescale(
    df: DataFrame,
    columns: Sequence[str],
    scales_df: DataFrame,
    keys: Sequence[str] = (),
    suffix: str = "",
) -> DataFrame:
    """Compute ``(value - center) / spread``, treating a spread of 0 as 1. Pass ``suffix`` to write to new columns."""
    return _apply_template(df, columns, scales_df, RESCALE_TEMPLATE, keys, suffix)


def build_imputed_inputs(
    df: DataFrame,
    inputs: Sequence[str],
    passthrough: Sequence[str] = ("row_id", "label"),
) -> DataFrame:
    """Build the inputs, then impute missing values with the medians of the labelled rows."""
    inputs_df = build_inputs(df, inputs, passthrough)
    continuous_inputs = get_continuous_inputs(inputs_df, inputs)
    if not continuous_inputs:
        return inputs_df
    return impute_missing(
        inputs_df,
        continuous_inputs,
        exact_quantiles(
            inputs_df.where("label IS NOT NULL"), continuous_inputs, MEDIAN
        ),
    )


def preprocess_by_group(
    df: DataFrame, features: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Add ``missing_mask``, then apply a signed log to heavy-tailed features and impute medians, both per group."""
    tail_flags_df = materialize_summary(
        feature_summary(df, features, keys).selectExpr(
            *keys, "feature", f"{IS_HEAVY_TAILED} AS heavy"
        )
    )
    flagged_df = with_derived_columns(df, missing_mask=missing_mask(features))
    transformed_df = _apply_template(
        flagged_df,
        features,
        tail_flags_df,
        f"IF({{heavy}}, {signed_log('{x}')}, {{x}})",
        keys,
    )
    return impute_missing(
        transformed_df, features, fit_medians(transformed_df, features, keys), keys
    )


def impute_and_scale_by_group(
    df: DataFrame, features: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Add missing indicators, then impute and robust-scale per group. A feature that is all null in a group becomes 0."""
    flagged_df = with_derived_columns(
        df, **{f"{name}_missing": missing_flag(name) for name in features}
    )
    imputed_df = impute_missing(
        flagged_df, features, fit_medians(df, features, keys), keys
    )
    return rescale(
        imputed_df,
        features,
        materialize_summary(fit_robust_scales(imputed_df, features, keys)),
        keys,
    ).fillna(0.0, features)


def rotate_columns(df: DataFrame, columns: Sequence[str], shift: str) -> DataFrame:
    """Replace each column's value with that of the column ``shift`` positions later, wrapping around."""
    array_expr = f"array({format_column_list(columns)})"
    return with_derived_columns(
        df,
        **{
            name: f"{array_expr}[pmod({index} + {shift}, {len(columns)})]"
            for index, name in enumerate(columns)
        },
    )

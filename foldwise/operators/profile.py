"""Univariate feature profiling: counts, missing values, moments, outliers and distributions.

Operators take wide-format rows with a ``label`` column and group by ``keys``.
Those that take a ``summary`` reuse the output of ``feature_summary`` instead of recomputing it from the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.functions import statistics as stats
from foldwise.functions.sql import with_derived_columns, to_aliased_columns, number
from foldwise.operators.ordering import unpivot_columns, sketch
from foldwise.runtime import core_count

HEAVY_TAIL_KURTOSIS = 5
IS_HEAVY_TAILED = f"((kurtosis > {HEAVY_TAIL_KURTOSIS}) IS TRUE)"
IS_OUTLIER = "(value < lower_fence OR value > upper_fence)"

MISSINGNESS_AGGS = {
    "n_rows": "count(*)",
    "n_present": "count(value)",
    "n_missing": "count(*) - count(value)",
    "missing_pct": "100 * (count(*) - count(value)) / count(*)",
}
LABEL_AGGS = {
    "n_positive": "sum(label)",
    "n_positive_missing": "sum(IF(value IS NULL, label, 0))",
    "rate_missing": "avg(IF(value IS NULL, label, NULL))",
    "rate_present": "avg(IF(value IS NULL, NULL, label))",
}
DISTRIBUTION_AGGS = {
    "mean": "avg(value)",
    "std": stats.sample_std("value"),
    "skewness": stats.sample_skewness("value"),
    "kurtosis": stats.sample_kurtosis("value"),
    "min_value": "min(value)",
    "max_value": "max(value)",
}


def feature_summary(
    rows: DataFrame,
    features: Sequence[str],
    keys: Sequence[str] = (),
    **extra_aggs: str,
) -> DataFrame:
    """Compute counts, label rates, moments and ``extra_aggs`` per feature in one aggregation. Supports streaming."""
    long_df = unpivot_columns(rows, features, [*keys, "label"])
    return long_df.groupBy(*keys, "feature").agg(
        *to_aliased_columns(
            **MISSINGNESS_AGGS, **LABEL_AGGS, **DISTRIBUTION_AGGS, **extra_aggs
        )
    )


def class_balance(rows: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute the class counts, the percentage of positives and the negative-to-positive ratio."""
    counts_df = rows.groupBy(*keys).agg(
        *to_aliased_columns(n_rows="count(*)", n_positive="count_if(label = 1)")
    )
    return _with_class_balance(
        with_derived_columns(counts_df, n_negative="n_rows - n_positive")
    )


def _with_class_balance(counts_df: DataFrame) -> DataFrame:
    return with_derived_columns(
        counts_df,
        positive_pct="try_divide(100 * n_positive, n_rows)",
        imbalance="try_divide(n_rows - n_positive, n_positive)",
    )


def pivot_splits(summary: DataFrame) -> DataFrame:
    """Pivot a summary on ``split`` to one row per feature, with training stats as is and exam stats as ``exam_<name>``."""
    aggs = {}
    for name in summary.drop("split", "feature").columns:
        for split, column in (("train", name), ("exam", f"exam_{name}")):
            pivot_expr = f"max(IF(split = '{split}', {name}, NULL))"
            aggs[column] = (
                f"coalesce({pivot_expr}, 0)" if name.startswith("n_") else pivot_expr
            )
    return summary.groupBy("feature").agg(*to_aliased_columns(**aggs))


def describe_features(splits_df: DataFrame, quartiles_df: DataFrame) -> DataFrame:
    """Build the full profile of the training features from the output of ``pivot_splits`` and their exact quartiles."""
    return _with_class_balance(
        splits_df.join(quartiles_df, "feature", "left")
    ).selectExpr(
        "feature",
        "n_present",
        "n_missing",
        "missing_pct",
        "exam_n_missing AS exam_missing",
        "exam_missing_pct",
        *(
            "mean",
            "std",
            "min_value",
            "q1",
            "median",
            "q3",
            "max_value",
            "skewness",
            "kurtosis",
        ),
        "(abs(skewness) > 1) IS TRUE AS is_skewed",
        f"{IS_HEAVY_TAILED} AS is_heavy_tailed",
        "positive_pct",
        "imbalance",
    )


def audit_missing_values(splits_df: DataFrame) -> DataFrame:
    """Report the features with nulls in either split, and their positive rates when missing and when present."""
    return splits_df.where("n_missing + exam_n_missing > 0").selectExpr(
        "feature",
        "n_missing AS train_missing",
        "exam_n_missing AS exam_missing",
        "try_divide(n_missing, n_rows) AS train_rate",
        "try_divide(exam_n_missing, exam_n_rows) AS exam_rate",
        "rate_missing AS positive_when_missing",
        "rate_present AS positive_when_present",
    )


def approximate_quartiles(
    rows: DataFrame,
    features: Sequence[str],
    keys: Sequence[str] = (),
    rank_error: float = 0.001,
) -> DataFrame:
    """Compute approximate quartiles and the exact count, minimum and maximum in a single scan."""
    quantile_names = ("min_value", "q1", "median", "q3", "max_value")
    sketch_df = sketch(
        rows, features, [0, 0.25, 0.5, 0.75, 1], round(2 / rank_error), keys
    )
    return sketch_df.selectExpr(
        *keys,
        "feature",
        "n_present",
        *(f"edges[{i}] AS {name}" for i, name in enumerate(quantile_names)),
    )


def outlier_fences(
    quartiles_df: DataFrame, keys: Sequence[str] = (), iqr_multiplier: float = 1.5
) -> DataFrame:
    """Compute Tukey's fences, ``iqr_multiplier`` interquartile ranges below ``q1`` and above ``q3``."""
    margin = f"{number(iqr_multiplier)} * (q3 - q1)"
    return quartiles_df.select(
        *keys,
        "feature",
        *to_aliased_columns(lower_fence=f"q1 - {margin}", upper_fence=f"q3 + {margin}"),
    )


def summarise_outliers(
    rows: DataFrame,
    features: Sequence[str],
    fences_df: DataFrame,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Count each feature's outliers and flag whether their positive rate is more than twice the overall rate."""
    group_keys = [*keys, "feature"]
    long_df = unpivot_columns(rows, features, [*keys, "label"]).join(
        F.broadcast(fences_df), group_keys, "left"
    )
    n_outliers = f"count_if({IS_OUTLIER})"
    n_positive_outliers = f"count_if({IS_OUTLIER} AND label = 1)"
    outlier_rate = stats.ratio(n_positive_outliers, n_outliers)
    observed = stats.exact_product(n_positive_outliers, "count(*)")
    expected = stats.exact_product(n_outliers, "sum(label)")
    return long_df.groupBy(*group_keys).agg(
        *to_aliased_columns(
            lower_fence="max(lower_fence)",
            upper_fence="max(upper_fence)",
            n_outliers=n_outliers,
            outlier_pct=f"100 * {n_outliers} / count(*)",
            outlier_rate=outlier_rate,
            overall_rate="avg(label)",
            enrichment=f"try_divide({outlier_rate}, avg(label))",
            enriched=f"{observed} > 2 * {expected}",
        )
    )


def histograms(
    rows: DataFrame,
    features: Sequence[str],
    summary: DataFrame,
    keys: Sequence[str] = (),
    n_bins: int = 60,
    n_heavy_tail_bins: int = 100,
) -> DataFrame:
    """Compute equal-width density histograms, including empty bins, and the normal density with the same mean and std."""
    group_keys = [*keys, "feature"]
    bin_params_df = with_derived_columns(
        summary.where("min_value < max_value"),
        n_bins=f"IF({IS_HEAVY_TAILED}, {n_heavy_tail_bins}, {n_bins})",
    )
    bin_no = "least(int(((value - min_value) * n_bins) / (max_value - min_value)), n_bins - 1)"
    bin_counts_df = (
        unpivot_columns(rows, features, keys)
        .where("value IS NOT NULL")
        .join(F.broadcast(bin_params_df), group_keys)
        .groupBy(*group_keys, *to_aliased_columns(bin_no=bin_no))
        .count()
    )
    bins_df = bin_params_df.selectExpr(
        "*", "explode(sequence(0, n_bins - 1)) AS bin_no"
    )
    return with_derived_columns(
        bins_df.join(bin_counts_df, [*group_keys, "bin_no"], "left"),
        width="(max_value - min_value) / n_bins",
        bin_center="min_value + (bin_no + 0.5D) * width",
        n_values="coalesce(`count`, 0)",
        density="n_values / (n_present * width)",
        normal_density=stats.flush_to_zero(
            stats.normal_density("bin_center", "mean", "std")
        ),
    ).select(
        *group_keys, "bin_no", "bin_center", "n_values", "density", "normal_density"
    )


def density_curves(
    rows: DataFrame,
    features: Sequence[str],
    summary: DataFrame,
    keys: Sequence[str] = (),
    n_points: int = 1000,
) -> DataFrame:
    """Compute Gaussian kernel density estimates for the features in ``summary``, using Scott's bandwidth.

    Values are first aggregated into bins a third of a bandwidth wide. Each bin acts as one kernel with the
    mean and variance of its values, which keeps the error far below 1% of the peak density and makes
    the cost after the scan independent of the row count.
    """
    group_keys = [*keys, "feature"]
    kde_params_df = summary.where("min_value < max_value").selectExpr(
        *group_keys,
        "n_present",
        "std * pow(n_present, -0.2D) AS bandwidth",
        "min_value - (max_value - min_value) / 2 AS first_x",
        f"2 * (max_value - min_value) / {n_points - 1} AS step",
    )
    long_df = (
        unpivot_columns(rows, features, keys)
        .where("value IS NOT NULL")
        .join(F.broadcast(kde_params_df), group_keys)
    )
    kernels_df = long_df.groupBy(
        *group_keys, F.expr("floor(3 * (value - first_x) / bandwidth)")
    ).agg(
        *to_aliased_columns(
            mass="count(*) / max(n_present * step)",
            center="avg((value - first_x) / step)",
            width="sqrt(pow(max(bandwidth), 2) + var_pop(value)) / max(step)",
        )
    )
    first_point = "int(greatest(floor(center - 7 * width), 0))"
    last_point = f"int(least(ceil(center + 7 * width), {n_points - 1}))"
    densities_df = (
        kernels_df.repartition(core_count(rows.sparkSession), *group_keys)
        .selectExpr("*", f"explode(sequence({first_point}, {last_point})) AS point_no")
        .groupBy(*group_keys, "point_no")
        .agg(
            *to_aliased_columns(
                density=f"sum(mass * {stats.normal_density('point_no', 'center', 'width')})"
            )
        )
    )
    grid_df = kde_params_df.selectExpr(
        "*", f"explode(sequence(0, {n_points - 1})) AS point_no"
    )
    return grid_df.join(densities_df, [*group_keys, "point_no"], "left").selectExpr(
        *group_keys,
        "point_no",
        "first_x + point_no * step AS x",
        "coalesce(density, 0D) AS density",
    )

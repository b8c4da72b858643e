"""Measure the label's association with features, their missingness and their transforms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.functions import identifiers
from foldwise.functions import statistics as stats
from foldwise.functions.features import FEATURE_TRANSFORMS, missing_stratum
from foldwise.functions.sql import (
    with_derived_columns,
    to_aliased_columns,
    number,
    over,
)
from foldwise.operators.ordering import equal_frequency_bins, unpivot_columns
from foldwise.operators.rank_statistics import spearman_with_label
from foldwise.runtime import materialize_summary

ABS_PEARSON_AGG = {"abs_pearson": f"abs({stats.pearson('value', 'label')})"}


def _rank(metric: str, keys: Sequence[str], tiebreaker: str = "feature") -> str:
    return f"row_number() {over(keys, stats.rounded_desc_order(metric, tiebreaker))}"


def missingness_label_tests(
    summary: DataFrame,
    keys: Sequence[str] = (),
    min_missing: int = 10,
    alpha: float = 0.01,
) -> DataFrame:
    """Compute Yates-corrected chi-squared and mutual information between each feature's missingness and the label."""
    contingency_cells = [
        ("n_positive_missing", "n_missing", "n_positive"),
        ("n_missing - n_positive_missing", "n_missing", "n_negative"),
        ("n_positive_present", "n_present", "n_positive"),
        ("n_present - n_positive_present", "n_present", "n_negative"),
    ]
    inverse_expected_sum = "try_divide(pow(n_rows, 3), double(n_missing) * n_present * n_positive * n_negative)"
    chi2_df = with_derived_columns(
        summary.where(f"n_missing > {min_missing}"),
        n_negative="n_rows - n_positive",
        n_positive_present="n_positive - n_positive_missing",
        cell_gap="greatest(abs(n_positive_missing - double(n_missing) * n_positive / n_rows) - 0.5D, 0D)",
        chi2=f"coalesce(cell_gap * cell_gap * {inverse_expected_sum}, 0D)",
        tail=stats.chi2_tail("chi2"),
    )
    return chi2_df.select(
        *keys,
        *("feature", "n_missing", "missing_pct", "rate_missing", "rate_present"),
        *to_aliased_columns(
            rate_ratio="IF(n_present > 0, rate_missing / greatest(rate_present, 0.001D), NULL)",
            chi2="chi2",
            p_value=stats.flush_to_zero("tail"),
            label_dependent=f"tail < {number(alpha)}",
            mutual_info=" + ".join(
                stats.mutual_information_term(*cell, "n_rows")
                for cell in contingency_cells
            ),
        ),
    )


def rank_features_by_correlation(
    df: DataFrame,
    features: Sequence[str],
    key: str | None = None,
    summary: DataFrame | None = None,
) -> DataFrame:
    """Compute each feature's absolute Pearson and Spearman correlation with the label, and its rank by each.

    Pass a materialised ``feature_summary`` that includes ``ABS_PEARSON_AGG`` to avoid an extra scan.
    """
    keys = [key] if key else []
    if summary is None:
        grouped_values = unpivot_columns(df, features, [*keys, "label"]).groupBy(
            *keys, "feature"
        )
        summary = materialize_summary(
            grouped_values.agg(
                *to_aliased_columns(n_present="count(value)", **ABS_PEARSON_AGG)
            )
        )
    pearson_df = summary.select(*keys, "feature", "n_present", *ABS_PEARSON_AGG)
    joined_df = pearson_df.join(
        spearman_with_label(df, features, pearson_df, key), [*keys, "feature"], "left"
    )
    correlations_df = with_derived_columns(joined_df, abs_spearman="abs(rho)").drop(
        "rho"
    )
    return with_derived_columns(
        correlations_df,
        pearson_rank=_rank("abs_pearson", keys),
        spearman_rank=_rank("abs_spearman", keys),
    )


def binned_mutual_information(
    imputed_df: DataFrame,
    features: Sequence[str],
    keys: Sequence[str] = (),
    n_bins: int = 32,
) -> DataFrame:
    """Compute feature-label mutual information over approximately equal-frequency bins, capturing nonlinear dependence."""
    group_keys = [*keys, "feature"]
    bins_df = equal_frequency_bins(imputed_df, features, n_bins, keys)
    bins_df = with_derived_columns(
        bins_df,
        all_rows=f"sum(n_rows) {over(group_keys)}",
        all_positive=f"sum(n_positive) {over(group_keys)}",
    )
    positive_term = stats.mutual_information_term(
        "n_positive", "n_rows", "all_positive", "all_rows"
    )
    negative_term = stats.mutual_information_term(
        "n_rows - n_positive", "n_rows", "all_rows - all_positive", "all_rows"
    )
    mutual_info_df = bins_df.groupBy(*group_keys).agg(
        *to_aliased_columns(
            n_bins="int(count(*))",
            mutual_info=f"greatest(sum({positive_term} + {negative_term}), 0D)",
        )
    )
    return with_derived_columns(
        with_derived_columns(mutual_info_df, mi_rank=_rank("mutual_info", keys)),
        in_top_five="mi_rank <= 5",
    )


def class_effect_sizes(
    df: DataFrame,
    features: Sequence[str],
    keys: Sequence[str] = (),
    min_diff: float = 0.05,
    max_std: float = 5,
) -> DataFrame:
    """Return unscaled features whose class means differ, with the effect size in negative-class standard deviations."""
    positive_value = "IF(label = 1, value, NULL)"
    negative_value = "IF(label = 0, value, NULL)"
    class_stats_df = (
        unpivot_columns(df, features, [*keys, "label"])
        .groupBy(*keys, "feature")
        .agg(
            *to_aliased_columns(
                mean_positive=f"avg({positive_value})",
                mean_negative=f"avg({negative_value})",
                std_positive=stats.sample_std(positive_value),
                std_negative=stats.sample_std(negative_value),
            )
        )
    )
    effects_df = with_derived_columns(
        class_stats_df,
        mean_diff="mean_positive - mean_negative",
        effect="try_divide(mean_diff, std_negative)",
    )
    filtered_df = effects_df.where(
        f"std_positive < {number(max_std)} AND abs(mean_diff) > {number(min_diff)}"
    )
    return filtered_df.drop("std_positive", "std_negative")


def signal_by_stratum(
    df: DataFrame, features: Sequence[str], top_n: int = 8, min_rows: int = 50
) -> DataFrame:
    """Return each missingness stratum's positive rate and the features most correlated with the label.

    Features are ranked only for 'none', and for 'both' when it has more than ``min_rows`` rows.
    A stratum with no ranked features gets one row with ``rank_no`` 0.
    """
    correlations_df = (
        unpivot_columns(
            with_derived_columns(df, stratum=missing_stratum()),
            features,
            ["stratum", "label"],
        )
        .groupBy("stratum", "feature")
        .agg(
            *to_aliased_columns(
                n_rows="count(*)",
                positive_rate="avg(label)",
                r=stats.pearson("value", "label"),
            )
        )
    )
    masked_df = with_derived_columns(
        correlations_df,
        abs_r=f"IF(stratum = 'none' OR stratum = 'both' AND n_rows > {min_rows}, abs(r), NULL)",
    )
    ranked_df = with_derived_columns(
        masked_df, place=_rank("abs_r", ["stratum"])
    ).where(f"place <= IF(abs_r IS NULL, 1, {top_n})")
    return ranked_df.selectExpr(
        "stratum",
        "IF(abs_r IS NULL, 0, place) AS rank_no",
        "n_rows",
        "positive_rate",
        "IF(abs_r IS NULL, NULL, feature) AS feature",
        "abs_r",
    )


def _impute_long_values(
    df: DataFrame,
    features: Sequence[str],
    medians_df: DataFrame,
    passthrough_cols: Sequence[str],
) -> DataFrame:
    long_df = unpivot_columns(df, features, passthrough_cols).join(
        F.broadcast(medians_df), "feature", "left"
    )
    return with_derived_columns(long_df, filled="coalesce(value, median)")


def detect_nonlinear_leakage(
    df: DataFrame,
    features: Sequence[str],
    medians_df: DataFrame,
    threshold: float = 0.04,
) -> DataFrame:
    """Compute per-class standard deviations and flag features whose raw, absolute or squared value correlates with the label."""
    feature_stats_df = (
        _impute_long_values(df, features, medians_df, ["label"])
        .groupBy("feature")
        .agg(
            *to_aliased_columns(
                std_negative=stats.sample_std("IF(label = 0, value, NULL)"),
                std_positive=stats.sample_std("IF(label = 1, value, NULL)"),
                r_raw=stats.pearson("filled", "label"),
                r_abs=stats.pearson(FEATURE_TRANSFORMS["abs"]("filled"), "label"),
                r_square=stats.pearson(FEATURE_TRANSFORMS["sq"]("filled"), "label"),
            )
        )
    )
    return with_derived_columns(
        feature_stats_df,
        leak=f"(greatest(abs(r_raw), abs(r_abs), abs(r_square)) > {number(threshold)}) IS TRUE",
    )


def residual_signal(
    scored_df: DataFrame,
    features: Sequence[str],
    medians_df: DataFrame,
    threshold: float = 0.03,
    top_n: int = 15,
) -> DataFrame:
    """Return the ``top_n`` feature transforms correlated with ``label - score``, indicating signal the model missed."""
    transforms = ["raw", "abs", "sq", "sign"]
    correlations_df = (
        _impute_long_values(
            with_derived_columns(scored_df, residual="label - score"),
            features,
            medians_df,
            ["residual"],
        )
        .groupBy("feature")
        .agg(
            *to_aliased_columns(
                **{
                    name: stats.pearson(FEATURE_TRANSFORMS[name]("filled"), "residual")
                    for name in transforms
                }
            )
        )
        .unpivot("feature", transforms, "form", "r")
        .where(f"abs(r) > {number(threshold)}")
    )
    return with_derived_columns(
        correlations_df, rank_no=_rank("abs(r)", (), "feature DESC, form DESC")
    ).where(f"rank_no <= {top_n}")


def driver_response(family_df: DataFrame, n_bins: int = 20) -> DataFrame:
    """Compute the positive rate in approximately equal-frequency bins of each dataset's driver feature."""
    bins_df = equal_frequency_bins(
        with_derived_columns(family_df, driving=identifiers.driving_value()),
        ["driving"],
        n_bins,
        ["dataset_id"],
    )
    return bins_df.selectExpr(
        *("dataset_id", "bin_no", f"{identifiers.driving_feature()} AS driver"),
        *("n_rows", "n_positive", "n_positive / n_rows AS positive_rate"),
        *("min_value", "max_value", "mean_value"),
    )


def driver_agreement(family_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Check whether the driver encoded in each dataset ID is the feature whose square correlates most with the label."""
    correlations_df = (
        unpivot_columns(family_df, features, ["dataset_id", "label"])
        .groupBy("dataset_id", "feature")
        .agg(
            *to_aliased_columns(
                strength=f"abs({stats.pearson(FEATURE_TRANSFORMS['sq']('value'), 'label')})"
            )
        )
    )
    ranked_df = with_derived_columns(
        correlations_df, place=_rank("strength", ["dataset_id"])
    )
    drivers_df = ranked_df.groupBy("dataset_id").agg(
        *to_aliased_columns(
            bits=identifiers.id_bits(),
            id_number=identifiers.id_number(),
            expected_driver=identifiers.driving_feature(),
            found_driver="max(IF(place = 1 AND strength IS NOT NULL, feature, NULL))",
            expected_strength=f"max(IF(feature = {identifiers.driving_feature()}, strength, NULL))",
            found_strength="max(IF(place = 1, strength, NULL))",
        )
    )
    return with_derived_columns(
        drivers_df, agrees="(expected_driver = found_driver) IS TRUE"
    )

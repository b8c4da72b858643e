"""Jobs that compare related datasets with each other, and the exam set with the training set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foldwise.functions.features import FEATURES
from foldwise.functions.identifiers import ANCHOR_DATASET, BASELINE_DATASET
from foldwise.operators import association, corruption, drift, profile
from foldwise.operators.rank_statistics import ks_distances
from foldwise.plans.profiling import BY_DATASET, family_information
from foldwise.runtime import run_concurrently, materialize_summary
from foldwise.sources.store import JobOutput
from foldwise.sources.tables import (
    DataDir,
    read_family,
    read_table,
    read_train_and_exam,
)


def _summarise_by_dataset(family_df: DataFrame) -> DataFrame:
    return profile.feature_summary(family_df, FEATURES, BY_DATASET)


def _corruption_states(family_df: DataFrame) -> DataFrame:
    return corruption.feature_states(_summarise_by_dataset(family_df))


def compare_datasets(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    anchor: str = ANCHOR_DATASET,
    baseline: str = BASELINE_DATASET,
) -> DataFrame:
    """Compare each available dataset with the anchor dataset and find the features whose distributions differ.

    Writes ``comparison``, ``missing_label_tests``, ``anomalies``, ``baseline_changes`` and ``top_features``.
    """
    family_df = read_family(spark, data_dir)

    def compute_summary_and_distances() -> tuple[DataFrame, DataFrame]:
        stats = materialize_summary(_summarise_by_dataset(family_df))
        return stats, materialize_summary(
            ks_distances(
                family_df, FEATURES, stats, "dataset_id", sorted({anchor, baseline})
            )
        )

    (summary, distances), mutual_info = run_concurrently(
        spark,
        compute_summary_and_distances,
        lambda: materialize_summary(family_information(family_df)),
    )
    anchor_distances, baseline_distances = (
        distances.where(distances.anchor == dataset_id)
        for dataset_id in (anchor, baseline)
    )
    comparison = drift.compare_to_anchor(summary, anchor_distances)
    JobOutput(spark, output_dir, "compare_datasets").publish(
        comparison=comparison,
        missing_label_tests=association.missingness_label_tests(summary, BY_DATASET),
        anomalies=corruption.anomalies(summary),
        baseline_changes=drift.baseline_changes(summary, baseline_distances, baseline),
        top_features=mutual_info.where("in_top_five"),
    )
    return comparison


def corruption_report(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Classify each feature's corruption per dataset: informative missingness, heavy tails, rescaling or none.

    Writes ``states``, ``state_matrix``, ``heavy_tails``, ``clean_features``, ``bit_flip_changes``,
    and ``histograms`` and ``mutual_information`` for charts.
    """
    family_df = read_family(spark, data_dir)
    states, mutual_info = run_concurrently(
        spark,
        lambda: materialize_summary(_corruption_states(family_df)),
        lambda: family_information(family_df),
    )
    report = corruption.state_evidence(states)
    matrix = corruption.pivot_states(states)
    JobOutput(spark, output_dir, "corruption_report").publish(
        states=report,
        state_matrix=matrix,
        heavy_tails=corruption.heavy_tails(states),
        clean_features=corruption.filter_clean_features(matrix),
        bit_flip_changes=corruption.find_bit_flip_changes(states),
        histograms=profile.histograms(family_df, FEATURES, states, BY_DATASET),
        mutual_information=mutual_info,
    )
    return report


def baseline_delta(
    spark: SparkSession, data_dir: DataDir, baseline: str = BASELINE_DATASET
) -> DataFrame:
    """List each dataset's distribution shifts and missing-rate changes relative to the baseline dataset."""
    family_df = read_family(spark, data_dir)
    summary = materialize_summary(_summarise_by_dataset(family_df))
    return drift.baseline_changes(
        summary,
        ks_distances(family_df, FEATURES, summary, "dataset_id", [baseline]),
        baseline,
    )


def anomaly_lists(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List each dataset's features with missing values, heavy tails, skew, a location shift or high dispersion."""
    return corruption.anomalies(_summarise_by_dataset(read_family(spark, data_dir)))


def heavy_tails(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List each dataset's heavy-tailed features with their dispersion and extreme values."""
    return corruption.heavy_tails(_summarise_by_dataset(read_family(spark, data_dir)))


def state_matrix(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Pivot the corruption states into a feature-by-dataset matrix and flag the features that stay clean."""
    return corruption.pivot_states(_corruption_states(read_family(spark, data_dir)))


def clean_features(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List the features that are clean in every dataset, or in at least four."""
    return corruption.filter_clean_features(state_matrix(spark, data_dir))


def bit_flip_changes(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Infer what each dataset id bit controls by comparing corruption states of ids that differ only in that bit."""
    return corruption.find_bit_flip_changes(
        _corruption_states(read_family(spark, data_dir))
    )


def driver_check(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Decode each dataset id and verify that the feature it encodes drives the label."""
    return association.driver_agreement(read_family(spark, data_dir), FEATURES)


def row_independence(
    spark: SparkSession, data_dir: DataDir, feature: str = "f12"
) -> DataFrame:
    """Check for dependence between rows at the same position in two datasets, which would leak labels."""
    return drift.positional_dependence(
        read_table(spark, data_dir, "family_rows"), feature
    )


def approx_drift_matrix(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Estimate pairwise distribution distances between datasets to identify those with the same corruption."""
    return drift.approximate_distance_matrix(read_family(spark, data_dir), FEATURES)


def clean_feature_density(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Estimate smooth density curves of the always-clean features to confirm that they match across datasets."""
    family_df = read_family(spark, data_dir)
    return profile.density_curves(
        family_df,
        FEATURES,
        materialize_summary(corruption.always_clean(_corruption_states(family_df))),
        BY_DATASET,
    )


def train_exam_drift(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Check each feature for distribution drift between the training and exam sets before predicting."""
    combined_df = read_train_and_exam(spark, data_dir, spread=True)
    summary = materialize_summary(
        profile.feature_summary(combined_df, FEATURES, ["split"])
    )
    distances = ks_distances(combined_df, FEATURES, summary, "split", ["train"])
    return drift.summarise_exam_drift(profile.pivot_splits(summary), distances)

"""Jobs that profile features and their association with the label."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from foldwise.functions.features import FEATURES
from foldwise.functions.sql import to_aliased_columns, text
from foldwise.operators import association, profile
from foldwise.operators.corruption import HAS_HIGH_STD
from foldwise.operators.discovery import DiscoveredDataset, numeric_columns
from foldwise.operators.folds import SEED
from foldwise.operators.neighbours import knn_mutual_information
from foldwise.operators.ordering import OUTER_QUARTILES, QUARTILES, exact_quantiles
from foldwise.operators.pairwise import find_correlated_pairs
from foldwise.operators.preparation import impute_missing, fit_medians
from foldwise.runtime import (
    run_concurrently,
    create_literal_df,
    materialize_summary,
    union_all,
)
from foldwise.sources.store import JobOutput
from foldwise.sources.tables import (
    DataDir,
    read_with_inferred_schema,
    read_family,
    read_table,
    read_train_and_exam,
)

BY_DATASET = ("dataset_id",)
FEATURE_STATS_SCHEMA = (
    "n_missing BIGINT, exam_missing BIGINT, is_gap_column BOOLEAN, treatment STRING"
)


class Source(NamedTuple):
    """A labelled table, its label column and its exam table."""

    table: str
    label: str
    exam_table: str


SOURCES = {
    "rows": Source("train_rows", "label", "exam_rows"),
    "scores": Source("base_oof", "y", "exam_scores"),
}


def profile_report(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    table: str = "train_rows",
    label: str = "label",
    exam_table: str = "exam_rows",
) -> DataFrame:
    """Profile the labelled dataset: size, class balance, and each feature's missing values and distribution.

    All numeric columns except ``row_id`` and the label are features. The exam table must have the same features.
    Writes ``profile``, ``missing_label_tests``, ``outliers``, ``label_correlations``,
    ``mutual_information`` and ``correlated_pairs``.
    """
    labelled_df = read_with_inferred_schema(spark, data_dir, table, spread=True)
    exam = read_with_inferred_schema(spark, data_dir, exam_table)
    if mismatched_features := (numeric_columns(labelled_df) ^ numeric_columns(exam)) - {
        "row_id",
        label,
    }:
        raise ValueError(
            f"Only one of {table} and {exam_table} has the features {sorted(mismatched_features)}"
        )
    dataset = DiscoveredDataset(labelled_df, exam, label)
    train, features = dataset.train, dataset.features
    summary, quartiles = run_concurrently(
        spark,
        lambda: materialize_summary(
            profile.feature_summary(
                dataset.both, features, ["split"], **association.ABS_PEARSON_AGG
            )
        ),
        lambda: materialize_summary(exact_quantiles(train, features, QUARTILES)),
    )
    train_summary = summary.where("split = 'train'")
    report_builders = {
        "profile": lambda: profile.describe_features(
            profile.pivot_splits(summary), quartiles
        ),
        "missing_label_tests": lambda: association.missingness_label_tests(
            train_summary
        ),
        "outliers": lambda: profile.summarise_outliers(
            train, features, profile.outlier_fences(quartiles)
        ),
        "label_correlations": lambda: association.rank_features_by_correlation(
            train, features, summary=train_summary
        ),
        "mutual_information": lambda: association.binned_mutual_information(
            impute_missing(train, features, quartiles), features
        ),
        "correlated_pairs": lambda: find_correlated_pairs(
            train, features, summary=train_summary
        ),
    }
    output = JobOutput(spark, output_dir, "profile_report")

    def publish_report(name: str) -> None:
        output.table(name).replace(dataset.with_names(report_builders[name]()))

    run_concurrently(
        spark, *(partial(publish_report, name) for name in report_builders)
    )
    return output.table("profile").read()


def build_source_dictionary(
    name: str, dataset: DiscoveredDataset
) -> tuple[DataFrame, DataFrame | None]:
    """Return a source's feature dictionary and its per-split feature summary (``None`` if it has no features)."""
    spark = dataset.train.sparkSession
    records = [(name, *entry) for entry in dataset.roles.items()]
    column_roles = create_literal_df(
        spark, records, "source_name STRING, column_name STRING, column_role STRING"
    )
    if not dataset.features:
        return (
            column_roles.unionByName(
                create_literal_df(spark, [], FEATURE_STATS_SCHEMA),
                allowMissingColumns=True,
            ),
            None,
        )

    summary = materialize_summary(
        profile.feature_summary(dataset.both, dataset.features, ["split"])
    )
    missingness_tests = association.missingness_label_tests(
        summary.where("split = 'train'")
    ).select("feature", "label_dependent")
    feature_stats = dataset.with_names(
        profile.pivot_splits(summary).join(missingness_tests, "feature", "left")
    )
    feature_exprs = {
        "n_missing": "coalesce(n_missing, 0)",
        "exam_missing": "coalesce(exam_n_missing, 0)",
        "is_gap_column": "label_dependent IS TRUE",
        "treatment": f"IF({profile.IS_HEAVY_TAILED}, 'signed_log', IF({HAS_HIGH_STD}, 'scale', 'keep'))",
    }
    dictionary = column_roles.join(
        feature_stats, column_roles.column_name == feature_stats.feature, "left"
    ).select(
        *column_roles.columns,
        *to_aliased_columns(
            **{
                alias: f"IF(column_role = 'feature', {expr}, NULL)"
                for alias, expr in feature_exprs.items()
            }
        ),
    )
    return materialize_summary(dictionary), summary


def _profile_source(
    spark: SparkSession, data_dir: DataDir, name: str, source: Source
) -> list[DataFrame]:
    """Return a source's feature dictionary, followed by its feature profile if it has any features."""
    labelled_df, exam = (
        read_with_inferred_schema(spark, data_dir, table)
        for table in (source.table, source.exam_table)
    )
    dataset = DiscoveredDataset(labelled_df, exam, source.label)
    dictionary, summary = build_source_dictionary(name, dataset)
    if summary is None:
        return [dictionary]
    quartiles = exact_quantiles(dataset.train, dataset.features, QUARTILES)
    report = dataset.with_names(
        profile.describe_features(profile.pivot_splits(summary), quartiles)
    )
    return [dictionary, report.selectExpr(f"{text(name)} AS source_name", "*")]


def feature_dictionary(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    table: str | None = None,
    label: str = "label",
    exam_table: str = "exam_rows",
) -> DataFrame:
    """Infer column roles, detect label-dependent missingness and recommend preprocessing for each feature.

    If ``table`` is omitted, profiles the training rows and the score cache. Writes ``profile``, and ``feature_lists``
    with each source's ``features`` and ``gap_columns``.
    """
    sources = {table: Source(table, label, exam_table)} if table else SOURCES
    results = run_concurrently(
        spark,
        *(
            partial(_profile_source, spark, data_dir, *entry)
            for entry in sources.items()
        ),
    )
    dictionary = union_all(result[0] for result in results)
    profiles = [report for result in results for report in result[1:]]
    feature_list_aggs = to_aliased_columns(
        features="sort_array(collect_list(IF(column_role = 'feature', column_name, NULL)))",
        gap_columns="sort_array(collect_list(IF(is_gap_column, column_name, NULL)))",
    )
    reports = {"profile": union_all(profiles)} if profiles else {}
    output = JobOutput(spark, output_dir, "feature_dictionary")
    output.publish(
        feature_lists=dictionary.groupBy("source_name").agg(*feature_list_aggs),
        **reports,
    )
    return dictionary


def class_balance(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count the rows per class in each dataset to measure class imbalance."""
    return profile.class_balance(read_table(spark, data_dir, "family_rows"), BY_DATASET)


def missing_audit(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compare missingness between training and exam rows, and measure how strongly it predicts the label."""
    summary = profile.feature_summary(
        read_train_and_exam(spark, data_dir), FEATURES, ["split"]
    )
    return profile.audit_missing_values(profile.pivot_splits(summary))


def missing_label_test(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Test each dataset's features for label-dependent missingness."""
    summary = profile.feature_summary(
        read_family(spark, data_dir), FEATURES, BY_DATASET
    )
    return association.missingness_label_tests(summary, BY_DATASET)


def iqr_outliers(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count each feature's outliers in every dataset and show where they are enriched with positives."""
    family = read_family(spark, data_dir)
    quartiles = materialize_summary(
        exact_quantiles(family, FEATURES, OUTER_QUARTILES, BY_DATASET)
    )
    return profile.summarise_outliers(
        family, FEATURES, profile.outlier_fences(quartiles, BY_DATASET), BY_DATASET
    )


def label_correlations(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Rank each dataset's features by their linear and rank correlations with the label."""
    return association.rank_features_by_correlation(
        read_family(spark, data_dir), FEATURES, "dataset_id"
    )


def correlated_pairs(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find strongly correlated, possibly redundant feature pairs in each dataset."""
    return find_correlated_pairs(read_family(spark, data_dir), FEATURES, "dataset_id")


def family_information(family: DataFrame) -> DataFrame:
    """Compute binned mutual information for each dataset's features after per-dataset median imputation."""
    imputed_df = impute_missing(
        family, FEATURES, fit_medians(family, FEATURES, BY_DATASET), BY_DATASET
    )
    return association.binned_mutual_information(imputed_df, FEATURES, BY_DATASET)


def binned_mutual_info(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Rank each dataset's features by mutual information with the label, which also captures non-linear signal."""
    return family_information(read_family(spark, data_dir))


def neighbour_mutual_info(
    spark: SparkSession, data_dir: DataDir, seed: int = SEED
) -> DataFrame:
    """Estimate each training feature's mutual information with the label using k-nearest neighbours."""
    return knn_mutual_information(
        read_table(spark, data_dir, "train_rows", spread=True), FEATURES, seed=seed
    )


def class_mean_effect(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List every dataset's unscaled features whose mean differs between the classes, with the effect size."""
    return association.class_effect_sizes(
        read_family(spark, data_dir), FEATURES, BY_DATASET
    )


def missing_strata_signal(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Report the positive rate of each missingness stratum and the features that remain predictive within it."""
    return association.signal_by_stratum(
        read_table(spark, data_dir, "train_rows"), FEATURES
    )


def feature_histograms(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute a density histogram and a fitted normal curve per dataset and feature."""
    family = read_family(spark, data_dir)
    summary = materialize_summary(profile.feature_summary(family, FEATURES, BY_DATASET))
    return profile.histograms(family, FEATURES, summary, BY_DATASET)


def response_curve(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute the positive rate across each dataset's driving feature to show whether it is monotonic or U-shaped."""
    return association.driver_response(read_table(spark, data_dir, "family_rows"))


def approx_feature_quantiles(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Estimate the quartiles of all features in all datasets in one scan, with a relative rank error of 0.001."""
    return profile.approximate_quartiles(
        read_family(spark, data_dir), FEATURES, BY_DATASET
    )

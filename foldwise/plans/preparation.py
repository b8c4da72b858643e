"""Preprocessing jobs: feature engineering, imputation, scaling, fold assignment and pseudo-labelling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foldwise.functions import features
from foldwise.functions.features import CLEAN_FEATURES, FEATURES
from foldwise.operators import preparation, scores
from foldwise.operators.folds import N_REPEATS, SEED, assign_folds, with_fold_columns
from foldwise.runtime import reliable_checkpoint
from foldwise.sources.schemas import BOOSTERS
from foldwise.sources.tables import (
    DataDir,
    read_family,
    read_table,
    read_train_and_exam,
)

ROW_COLUMNS = ("split", "row_id", "label")
IS_TRAIN = "split = 'train'"


def feature_set_raw(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the 16 raw features and three missing indicators, for tree models that handle missing values natively."""
    return preparation.build_inputs(
        read_train_and_exam(spark, data_dir), features.RAW_INPUTS, ROW_COLUMNS
    )


def feature_set_diagnostic(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Build the 24 inputs for leakage detection, covering every feature."""
    return preparation.build_inputs(
        read_train_and_exam(spark, data_dir), features.DIAGNOSTIC_INPUTS, ROW_COLUMNS
    )


def feature_set_base(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Build the 13 inputs for the initial models: missing indicators, informative features and heavy-tail transforms."""
    return preparation.build_inputs(
        read_train_and_exam(spark, data_dir), features.BASE_INPUTS, ROW_COLUMNS
    )


def feature_set_extended(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Build the 24 extended inputs: missing indicators, interactions, heavy-tail transforms and threshold bins."""
    return preparation.build_inputs(
        read_train_and_exam(spark, data_dir), features.EXTENDED_INPUTS, ROW_COLUMNS
    )


def feature_set_rich(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Build the 40 candidate inputs for feature selection, and each row's missingness stratum."""
    passthrough_columns = [*ROW_COLUMNS, f"{features.missing_stratum()} AS stratum"]
    return preparation.build_inputs(
        read_train_and_exam(spark, data_dir), features.RICH_INPUTS, passthrough_columns
    )


def feature_set_final(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Build the 13 selected inputs and impute missing values with medians fitted on the training rows only."""
    return preparation.build_imputed_inputs(
        read_train_and_exam(spark, data_dir), features.FINAL_INPUTS, ROW_COLUMNS
    )


def impute_median_by_fold(
    spark: SparkSession, data_dir: DataDir, seed: int = SEED
) -> DataFrame:
    """Impute each fold's missing values with the medians of the other folds to avoid cross-validation leakage."""
    train = reliable_checkpoint(
        with_fold_columns(read_table(spark, data_dir, "train_rows"), seed=seed)
    )
    imputed_df = preparation.impute_missing(
        train, FEATURES, preparation.fit_fold_medians(train, FEATURES), ["fold"]
    )
    return imputed_df.select("row_id", "fold", "label", *FEATURES)


def scale_robust(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Impute and scale all features by training median and interquartile range, so heavy tails don't dominate."""
    imputed_df = preparation.build_imputed_inputs(
        read_train_and_exam(spark, data_dir, spread=True), FEATURES, ROW_COLUMNS
    )
    return preparation.rescale(
        imputed_df,
        FEATURES,
        preparation.fit_robust_scales(imputed_df.where(IS_TRAIN), FEATURES),
    )


def scale_standard_poly(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Expand the clean features with squared terms and standardise them using training statistics."""
    inputs = features.with_squares(CLEAN_FEATURES)
    imputed_df = preparation.build_imputed_inputs(
        read_train_and_exam(spark, data_dir), CLEAN_FEATURES, ROW_COLUMNS
    )
    expanded_df = preparation.build_inputs(imputed_df, inputs, ROW_COLUMNS)
    return preparation.rescale(
        expanded_df,
        inputs,
        preparation.fit_standard_scales(expanded_df.where(IS_TRAIN), inputs),
    )


def prepare_family_features(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Preprocess each dataset based on its corruption: record missing indicators, transform heavy tails and impute."""
    preprocessed_df = preparation.preprocess_by_group(
        read_family(spark, data_dir), FEATURES, ["dataset_id"]
    )
    return preprocessed_df.select(
        "dataset_id", "row_no", "label", "missing_mask", *FEATURES
    )


def stratified_folds(
    spark: SparkSession, data_dir: DataDir, seed: int = SEED
) -> DataFrame:
    """Assign each dataset's rows to five reproducible folds, stratified by label."""
    df = read_table(spark, data_dir, "family_rows").select(
        "dataset_id", "row_no", "label"
    )
    return assign_folds(df, seed=seed, keys=["dataset_id"], row_id="row_no").drop(
        "repeat_no"
    )


def repeated_folds(
    spark: SparkSession, data_dir: DataDir, repeats: int = N_REPEATS, seed: int = SEED
) -> DataFrame:
    """Assign training rows to repeated stratified folds, so that separate jobs compare models on the same splits."""
    train = read_table(spark, data_dir, "train_rows", spread=True).select(
        "row_id", "label"
    )
    return assign_folds(train, repeats, seed).select(
        "row_id", "repeat_no", "label", "fold"
    )


def pseudo_labels(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Augment the training set with exam rows pseudo-labelled with high confidence by the three-booster blend."""
    train, exam, exam_scores = (
        read_table(spark, data_dir, name)
        for name in ("train_rows", "exam_rows", "exam_scores")
    )
    return scores.with_pseudo_labels(
        train, exam, scores.blend_exam_scores(exam_scores, BOOSTERS), FEATURES
    )

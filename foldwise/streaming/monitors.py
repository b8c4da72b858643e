"""Streaming data quality monitors. Their state is limited to a few aggregates per day, dataset and feature."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.features import FEATURES
from foldwise.functions.sql import with_derived_columns, to_aliased_columns
from foldwise.operators import profile
from foldwise.operators.corruption import feature_states
from foldwise.operators.ordering import (
    OUTER_QUARTILES,
    exact_quantiles,
    unpivot_columns,
)
from foldwise.sources.store import JobOutput
from foldwise.sources.tables import DataDir, read_stream, read_table
from foldwise.streaming.plumbing import StreamSpec, run_available_now


def stream_missing_monitor(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Monitor daily missing-value rates per dataset and feature, and whether missingness depends on the label.

    Upserts into the ``daily_gaps`` table and returns it.
    """
    stream_df = with_derived_columns(
        read_stream(spark, data_dir, "family_rows", files_per_batch),
        load_date="date(loaded_at)",
    )
    keys = ["load_date", "dataset_id", "feature"]
    daily_stats = profile.feature_summary(stream_df, FEATURES, keys[:2]).where(
        "n_missing > 0"
    )
    output = JobOutput(spark, output_dir, "stream_missing_monitor")
    table = output.table("daily_gaps", keys=keys)
    run_available_now(
        output,
        gaps=StreamSpec(
            daily_stats.select(
                *keys, "n_rows", "n_missing", "rate_missing", "rate_present"
            ),
            table.add,
            "update",
        ),
    )
    return table.read()


def stream_feature_states(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert each dataset's feature statistics and corruption states into the ``feature_states`` table."""
    stream_df = read_stream(spark, data_dir, "family_rows", files_per_batch)
    keys = ["dataset_id", "feature"]
    states = feature_states(
        profile.feature_summary(stream_df, FEATURES, keys[:1])
    ).select(*keys, "n_rows", "n_missing", "mean", "std", "kurtosis", "feature_state")
    output = JobOutput(spark, output_dir, "stream_feature_states")
    table = output.table("feature_states", keys=keys)
    run_available_now(output, states=StreamSpec(states, table.add, "update"))
    return table.read()


def stream_exam_drift(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Monitor daily drift of incoming exam rows against the training set's missing-value rates and outlier fences.

    The ``training_profile`` baseline is computed on the first run only. Upserts into ``daily_drift`` and returns it.
    """
    output = JobOutput(spark, output_dir, "stream_exam_drift")
    baseline_table = output.table("training_profile")
    if not baseline_table.exists():
        train_df = read_table(spark, data_dir, "train_rows")
        missing_rates = profile.feature_summary(train_df, FEATURES).selectExpr(
            "feature", "missing_pct AS train_missing_pct"
        )
        fences = profile.outlier_fences(
            exact_quantiles(train_df, FEATURES, OUTER_QUARTILES)
        )
        baseline_table.replace(missing_rates.join(fences, "feature", "left"))

    stream_df = with_derived_columns(
        read_stream(spark, data_dir, "exam_rows", files_per_batch),
        received_date="date(received_at)",
    )
    keys = ["received_date", "feature"]
    daily_drift = (
        unpivot_columns(stream_df, FEATURES, keys[:1])
        .join(F.broadcast(baseline_table.read()), "feature", "left")
        .groupBy(*keys, "train_missing_pct")
        .agg(
            *to_aliased_columns(
                **profile.MISSINGNESS_AGGS, n_outliers=f"count_if({profile.IS_OUTLIER})"
            )
        )
        .selectExpr(
            *keys,
            "n_rows",
            "n_missing",
            "n_outliers",
            "missing_pct - train_missing_pct AS missing_delta_pp",
        )
    )
    table = output.table("daily_drift", keys=keys)
    run_available_now(output, drift=StreamSpec(daily_drift, table.add, "update"))
    return table.read()

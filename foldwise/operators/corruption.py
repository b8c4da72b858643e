"""Classify data corruption per dataset and feature. All functions operate on ``feature_summary`` rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from foldwise.functions.identifiers import DATASET_IDS, ID_BITS
from foldwise.functions.sql import (
    case_when,
    with_derived_columns,
    to_aliased_columns,
    over,
)
from foldwise.operators.profile import IS_HEAVY_TAILED

# Each state's index is its numeric code. MNAR stands for "missing not at random".
STATES = ("CLEAN", "SCALED", "HEAVY_TAIL", "MNAR")

HAS_HIGH_STD = "std > 10"

# Maps each anomaly to its metric column and the SQL condition that detects it.
ANOMALIES = {
    "missing": ("n_missing", "n_missing > 10"),
    "heavy_tail": ("kurtosis", IS_HEAVY_TAILED),
    "skewed": ("skewness", "abs(skewness) > 0.5D"),
    "shifted": ("mean", "abs(mean) > 5"),
    "high_variance": ("std", HAS_HIGH_STD),
}


def feature_states(summary_df: DataFrame) -> DataFrame:
    """Add ``feature_state``, checking in priority order: over 5% missing, heavy tail, standard deviation above 10."""
    return with_derived_columns(
        summary_df,
        is_heavy_tailed=IS_HEAVY_TAILED,
        feature_state=f"""CASE WHEN 100 * n_missing > 5 * n_rows THEN 'MNAR'
                               WHEN is_heavy_tailed THEN 'HEAVY_TAIL'
                               WHEN {HAS_HIGH_STD} THEN 'SCALED'
                               ELSE 'CLEAN' END""",
    )


def state_evidence(states_df: DataFrame) -> DataFrame:
    """Return each feature state with its supporting statistics. Label rates are null unless the state is MNAR."""
    return states_df.selectExpr(
        *(
            "dataset_id",
            "feature",
            "feature_state",
            "missing_pct",
            "kurtosis",
            "std",
            "min_value",
            "max_value",
        ),
        "is_heavy_tailed",
        "IF(feature_state = 'MNAR', rate_missing, NULL) AS rate_missing",
        "IF(feature_state = 'MNAR', rate_present, NULL) AS rate_present",
    )


def heavy_tails(summary_df: DataFrame) -> DataFrame:
    """Return heavy-tailed features with their kurtosis, standard deviation, min and max, regardless of state."""
    return summary_df.where(IS_HEAVY_TAILED).select(
        "dataset_id", "feature", "kurtosis", "std", "min_value", "max_value"
    )


def anomalies(summary_df: DataFrame) -> DataFrame:
    """Return one row per dataset, feature and detected anomaly."""
    metric_exprs = {
        name: f"IF({condition}, double({metric}), NULL)"
        for name, (metric, condition) in ANOMALIES.items()
    }
    metrics_df = summary_df.select(
        "dataset_id", "feature", *to_aliased_columns(**metric_exprs)
    )
    return metrics_df.unpivot(
        ["dataset_id", "feature"], list(ANOMALIES), "anomaly", "measure"
    ).where("measure IS NOT NULL")


def pivot_states(states_df: DataFrame, min_clean_datasets: int = 4) -> DataFrame:
    """Pivot to one row per feature, with a state code column per possible dataset and a count of clean states."""
    encoded_df = with_derived_columns(
        states_df,
        code=case_when(
            "feature_state", {state: str(code) for code, state in enumerate(STATES)}
        ),
    )
    return encoded_df.groupBy("feature").agg(
        *to_aliased_columns(
            **{
                f"d{dataset_id}": f"max(IF(dataset_id = '{dataset_id}', code, NULL))"
                for dataset_id in DATASET_IDS
            },
            n_clean="int(count_if(code = 0))",
            always_clean="max(code) = 0",
            mostly_clean=f"count_if(code = 0) >= {min_clean_datasets}",
        )
    )


def filter_clean_features(pivoted_df: DataFrame) -> DataFrame:
    """Filter the output of ``pivot_states`` to features that are always or mostly clean."""
    return pivoted_df.where("always_clean OR mostly_clean").select(
        "feature", "n_clean", "always_clean", "mostly_clean"
    )


def always_clean(states_df: DataFrame) -> DataFrame:
    """Return the rows for features that are clean in every dataset."""
    flagged_df = with_derived_columns(
        states_df, never_hit=f"every(feature_state = 'CLEAN') {over(['feature'])}"
    )
    return flagged_df.where("never_hit").drop("never_hit")


def find_bit_flip_changes(states_df: DataFrame) -> DataFrame:
    """Find feature state changes between pairs of datasets whose IDs differ by exactly one bit."""
    per_bit_df = states_df.selectExpr(
        "*", f"explode(sequence(0, {ID_BITS - 1})) AS bit_no"
    )
    keyed_df = with_derived_columns(
        per_bit_df,
        dataset_from=f"overlay(dataset_id, '0', {ID_BITS} - bit_no)",
        dataset_to=f"overlay(dataset_id, '1', {ID_BITS} - bit_no)",
    )
    state_exprs = {
        f"state_{side}": f"max(IF(dataset_id = dataset_{side}, feature_state, NULL))"
        for side in ("from", "to")
    }
    pairs_df = keyed_df.groupBy("dataset_from", "dataset_to", "feature", "bit_no").agg(
        *to_aliased_columns(**state_exprs)
    )
    return pairs_df.where("state_from != state_to")

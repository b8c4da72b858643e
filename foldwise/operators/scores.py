"""Align, compare and reuse cached out-of-fold scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from foldwise.functions import gates
from foldwise.functions.features import row_mean
from foldwise.functions.sql import (
    with_derived_columns,
    to_aliased_columns,
    number,
    over,
    text,
)
from foldwise.functions.statistics import array_mean, array_standard_error, pearson
from foldwise.operators.ordering import average_ranks
from foldwise.operators.thresholds import unpivot_model_scores
from foldwise.runtime import union_all

# Pseudo-labelling thresholds: exam rows scored above the first or below the second are confident enough to train on.
CONFIDENT_POSITIVE = 0.90
CONFIDENT_NEGATIVE = 0.03


def _score_columns(cache: DataFrame) -> list[str]:
    return cache.drop("row_id", "y").columns


def join_score_caches(base_df: DataFrame, extra_df: DataFrame) -> DataFrame:
    """Inner-join two score caches on ``row_id`` and ``y``, and rename ``y`` to ``label``."""
    return base_df.join(extra_df, ["row_id", "y"]).withColumnRenamed("y", "label")


def misaligned_rows(
    base_df: DataFrame, extra_df: DataFrame, train_df: DataFrame | None = None
) -> DataFrame:
    """Return the rows that are missing or have mismatched labels across the caches and, if given, the training set."""
    labels_df = base_df.selectExpr("row_id", "y AS base_y").unionByName(
        extra_df.selectExpr("row_id", "y AS extra_y"), True
    )
    columns, checks = ["base_y", "extra_y"], {
        "uncached": "base_y IS NULL OR extra_y IS NULL"
    }
    if train_df is not None:
        labels_df = labels_df.unionByName(train_df.select("row_id", "label"), True)
        columns, checks = ["label", *columns], {"orphan": "label IS NULL", **checks}
    checks["label_mismatch"] = (
        f"least({', '.join(columns)}) != greatest({', '.join(columns)})"
    )
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{name}'" for name, condition in checks.items()
    )
    row_labels_df = labels_df.groupBy("row_id").agg(
        *to_aliased_columns(**{column: f"max({column})" for column in columns})
    )
    return row_labels_df.selectExpr(
        "row_id", f"CASE {when_clauses} END AS problem", *columns
    ).where("problem IS NOT NULL")


def unpivot_scores(caches: Sequence[DataFrame], candidates_df: DataFrame) -> DataFrame:
    """Unpivot all scores to ``source_name``, ``column_no``, ``row_id``, ``y`` and ``score``, replacing NaN with null.

    Candidates have no label column, so their labels are joined from the first cache.
    """
    cached_score_dfs = [
        unpivot_model_scores(cache, _score_columns(cache), ["row_id", "y"]).selectExpr(
            "model AS source_name", "0 AS column_no", "row_id", "y", "score"
        )
        for cache in caches
    ]
    candidate_scores_df = candidates_df.join(
        caches[0].select("row_id", "y"), "row_id", "left"
    ).selectExpr(
        "run_id AS source_name",
        "row_id",
        "y",
        "posexplode(scores) AS (column_no, score)",
    )
    return with_derived_columns(
        union_all([*cached_score_dfs, candidate_scores_df]), score="nanvl(score, NULL)"
    )


def source_summary(scores_df: DataFrame, expected_ids_df: DataFrame) -> DataFrame:
    """Summarise each stored score column: row and null counts, range, mean and number of expected IDs missing."""
    flagged_df = scores_df.join(
        expected_ids_df.selectExpr("row_id", "true AS expected"), "row_id", "left"
    )
    return flagged_df.groupBy("source_name", "column_no").agg(
        *to_aliased_columns(
            n_rows="count(*)",
            n_null="count_if(score IS NULL)",
            n_uncovered=f"{expected_ids_df.count()} - count(expected)",
            min_score="min(score)",
            mean_score="avg(score)",
            max_score="max(score)",
        )
    )


def rank_shares(cache: DataFrame, models: Sequence[str], suffix: str = "") -> DataFrame:
    """Compute each model's percentile rank (average rank / row count) per ``row_id``, appending ``suffix`` to its name."""
    pivot_exprs = {
        model + suffix: f"max(IF(feature = {text(model)}, rank_share, NULL))"
        for model in models
    }
    return (
        average_ranks(cache, models, carry=["row_id"])
        .groupBy("row_id")
        .agg(*to_aliased_columns(**pivot_exprs))
    )


def candidate_coverage(cache: DataFrame, candidates_df: DataFrame) -> DataFrame:
    """Return each run's ``n_columns`` and ``is_complete``, which is true if it scores every cached row without NaNs."""
    score_checks_df = candidates_df.selectExpr(
        "run_id",
        "row_id",
        "size(scores) AS n_columns",
        "isnan(array_max(scores)) AS has_nan",
    )
    return (
        score_checks_df.join(
            cache.selectExpr("row_id", "true AS is_cached"), "row_id", "left"
        )
        .groupBy("run_id")
        .agg(
            *to_aliased_columns(
                n_columns="min(n_columns)",
                is_complete=f"count_if(is_cached AND NOT has_nan) = {cache.count()}",
            )
        )
    )


def candidate_similarity(
    cache: DataFrame, models: Sequence[str], candidates_df: DataFrame
) -> DataFrame:
    """Correlate each run's first score column with each cached model, and flag runs that pass the diversity check."""
    joined_df = candidates_df.selectExpr(
        "run_id", "row_id", "get(scores, 0) AS offered"
    ).join(cache, "row_id", "left")
    cleaned_df = with_derived_columns(
        joined_df, offered="IF(label IS NULL, NULL, nanvl(offered, NULL))"
    )
    correlations_df = cleaned_df.groupBy("run_id").agg(
        *to_aliased_columns(
            n_rows="count(offered)",
            **{model: pearson("offered", model) for model in models},
        )
    )
    long_df = correlations_df.unpivot(["run_id", "n_rows"], list(models), "model", "r")
    return with_derived_columns(
        long_df, corr_max=f"max(r) {over(['run_id'])}"
    ).selectExpr(
        "run_id", "model", "n_rows", "r", "corr_max", f"{gates.IS_DIVERSE} AS diverse"
    )


def paired_comparisons(fold_metrics_df: DataFrame) -> DataFrame:
    """Compare every ordered pair of models by their per-fold F1 differences, given ``collect_fold_metrics`` output."""
    all_models_expr = (
        f"collect_list(struct(model, fold_f1, f1_mean, f1_std)) {over(())}"
    )
    pairs_df = (
        with_derived_columns(fold_metrics_df, others=all_models_expr)
        .selectExpr("*", "explode(others) AS other")
        .where("other.model != model")
    )
    deltas_df = with_derived_columns(
        pairs_df,
        deltas="zip_with(other.fold_f1, fold_f1, (candidate, baseline) -> candidate - baseline)",
        delta_mean=array_mean("deltas"),
        delta_se=array_standard_error("deltas"),
    )
    return deltas_df.selectExpr(
        "model AS baseline",
        "other.model AS candidate",
        "f1_mean AS baseline_mean",
        "f1_std AS baseline_std",
        "other.f1_mean AS candidate_mean",
        "other.f1_std AS candidate_std",
        "delta_mean",
        "delta_se",
        f"{gates.collapses('deltas')} AS collapses",
        "delta_mean > 2 * delta_se AS better",
    )


def pseudo_label(score_expr: str) -> str:
    """Return a SQL expression that is 1 for a confident positive, 0 for a confident negative and null otherwise."""
    high = number(CONFIDENT_POSITIVE)
    low = number(CONFIDENT_NEGATIVE)
    return (
        f"CASE WHEN {score_expr} > {high} THEN 1 WHEN {score_expr} < {low} THEN 0 END"
    )


def blend_exam_scores(exam_scores_df: DataFrame, models: Sequence[str]) -> DataFrame:
    """Average the scores of ``models`` into one ``score``, deduplicating redelivered rows by ``row_id``."""
    return exam_scores_df.selectExpr(
        "row_id", f"{row_mean(models)} AS score"
    ).dropDuplicates(["row_id"])


def with_pseudo_labels(
    train_df: DataFrame,
    exam_df: DataFrame,
    scores_df: DataFrame,
    features: Sequence[str],
) -> DataFrame:
    """Append exam rows with a confident ``score`` to the training set as pseudo-labelled rows, marked by ``origin``."""
    labelled_df = train_df.selectExpr(
        "'train' AS origin", "row_id", "label", "double(NULL) AS confidence", *features
    )
    pseudo_labelled_df = exam_df.join(
        with_derived_columns(scores_df, label=pseudo_label("score")).where(
            "label IS NOT NULL"
        ),
        "row_id",
    )
    return labelled_df.unionByName(
        pseudo_labelled_df.selectExpr(
            "'pseudo' AS origin", "row_id", "label", "score AS confidence", *features
        )
    )

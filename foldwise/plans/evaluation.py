"""Jobs that evaluate cached scores, tune thresholds and blend weights, and apply them to the exam set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foldwise.functions.features import (
    INFORMATIVE_NULL_FEATURES,
    missing_stratum,
    row_mean,
)
from foldwise.functions.sql import case_when, with_derived_columns, number
from foldwise.operators import scores, strategies, thresholds
from foldwise.operators.blending import search_blends
from foldwise.operators.folds import N_REPEATS, SEED, assign_folds
from foldwise.runtime import (
    run_concurrently,
    reliable_checkpoint,
    collect_summary,
    create_literal_df,
)
from foldwise.sources.predictions import write_predictions
from foldwise.sources.schemas import ALL_MODELS, BASE_MODELS, double_columns_ddl
from foldwise.sources.store import JobOutput
from foldwise.sources.tables import (
    DataDir,
    read_base_scores,
    read_oof_caches,
    read_table,
)

BLENDED_MODELS = ("xgb", "mlp", "rf", "lgbm")


def _assign_strata(df: DataFrame) -> DataFrame:
    return df.selectExpr("row_id", f"{missing_stratum()} AS stratum")


def _blend_with_strata(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    blended_scores = read_base_scores(spark, data_dir).selectExpr(
        "row_id", "label", f"{row_mean(BASE_MODELS)} AS score"
    )
    return blended_scores.join(
        _assign_strata(read_table(spark, data_dir, "train_rows")), "row_id"
    )


def confusion_at_threshold(
    spark: SparkSession,
    data_dir: DataDir,
    threshold: float = thresholds.DEFAULT_THRESHOLD,
) -> DataFrame:
    """Compute each base model's confusion matrix, precision, recall and F1 at the given threshold."""
    model_scores = thresholds.unpivot_model_scores(
        read_base_scores(spark, data_dir), BASE_MODELS
    )
    return thresholds.confusion_metrics(
        model_scores, ["model"], number(threshold)
    ).drop("n_rows", "n_positive")


def threshold_sweep(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Sweep every base model's decision threshold, with confusion matrix, precision, recall and F1 at each step."""
    curves = thresholds.threshold_curves(
        thresholds.unpivot_model_scores(read_base_scores(spark, data_dir), BASE_MODELS),
        ["model"],
    )
    return curves.select(
        "model",
        "grid_no",
        "threshold",
        "tp",
        "fp",
        "fn",
        "tn",
        "pos_precision",
        "pos_recall",
        "f1",
        "is_best",
    )


def precision_recall_curve(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute each base model's full precision-recall curve, with one point per distinct score."""
    model_scores = thresholds.unpivot_model_scores(
        read_base_scores(spark, data_dir), BASE_MODELS
    )
    return thresholds.precision_recall_points(model_scores, ["model"])


def honest_fold_f1(
    spark: SparkSession, data_dir: DataDir, seed: int = SEED
) -> DataFrame:
    """Compute each base model's F1 on 50 held-out folds, with thresholds tuned out-of-fold and in-sample (optimistic)."""
    base_scores = read_base_scores(spark, data_dir, spread=True)
    return thresholds.repeated_fold_f1(base_scores, BASE_MODELS, seed).where(
        "n_rows > 0"
    )


def cv_summary(spark: SparkSession, data_dir: DataDir, seed: int = SEED) -> DataFrame:
    """Flag the base model with the best cross-validated F1 and report each model's bias from in-sample tuning."""
    return thresholds.summarise_folds(honest_fold_f1(spark, data_dir, seed))


def paired_model_deltas(
    spark: SparkSession, data_dir: DataDir, seed: int = SEED
) -> DataFrame:
    """Compare the cached models pairwise on the same 50 folds and flag the differences that exceed noise."""
    fold_metrics = thresholds.repeated_fold_f1(
        scores.join_score_caches(*read_oof_caches(spark, data_dir)), ALL_MODELS, seed
    )
    return scores.paired_comparisons(
        thresholds.collect_fold_metrics(fold_metrics, ["model"])
    )


def threshold_strategies(
    spark: SparkSession, data_dir: DataDir, seed: int = SEED
) -> DataFrame:
    """Compare global, per-stratum and prior-aware thresholds for the equal-weight blend by repeated cross-validation."""
    return strategies.compare_strategies(
        reliable_checkpoint(
            assign_folds(_blend_with_strata(spark, data_dir), N_REPEATS, seed)
        )
    )


def stratum_predictions(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Predict the exam rows from their equal-weight blend with one threshold per missingness stratum.

    Writes ``predictions_csv``, ``predictions`` and ``unscored_rows``.
    """
    stratum_thresholds = strategies.fit_thresholds(
        _blend_with_strata(spark, data_dir), "stratum"
    )
    exam = _assign_strata(read_table(spark, data_dir, "exam_rows"))
    blended_scores = scores.blend_exam_scores(
        read_table(spark, data_dir, "exam_scores"), BASE_MODELS
    )
    predictions = strategies.predict_by(
        exam.join(blended_scores, "row_id"), stratum_thresholds, "stratum"
    ).select("row_id", "stratum", "score", "threshold", "used_fallback", "prediction")
    output = JobOutput(spark, output_dir, "stratum_predictions")
    run_concurrently(
        spark,
        lambda: write_predictions(output, predictions),
        lambda: output.publish(
            unscored_rows=exam.join(blended_scores, "row_id", "left_anti")
        ),
    )
    return output.table("predictions").read()


def prediction_sanity(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Check that each base model's predicted positive rate is plausible, and higher where f11 or f15 is missing."""
    best = thresholds.best_thresholds(
        thresholds.unpivot_model_scores(read_base_scores(spark, data_dir), BASE_MODELS),
        ["model"],
    )
    threshold_by_model = {
        row["model"]: row["threshold"] for row in collect_summary(best).to_pylist()
    }
    threshold_exprs = {
        model: number(threshold_by_model.get(model, thresholds.DEFAULT_THRESHOLD))
        for model in BASE_MODELS
    }
    exam = read_table(spark, data_dir, "exam_rows").select(
        "row_id", *INFORMATIVE_NULL_FEATURES
    )
    scored = exam.join(
        read_table(spark, data_dir, "exam_scores").dropDuplicates(["row_id"]), "row_id"
    )
    predictions = with_derived_columns(
        scored,
        **{
            model: f"int({model} >= {threshold})"
            for model, threshold in threshold_exprs.items()
        },
    )
    return strategies.segment_rates(predictions, BASE_MODELS).selectExpr(
        "model",
        "segment",
        f"{case_when('model', threshold_exprs)} AS threshold",
        "n_rows",
        "n_positive",
        "positive_rate",
        "in_range",
    )


def blend_weight_search(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Tune the blend weights of four models for F1 with a coarse-to-fine grid search."""
    blends = search_blends(
        read_base_scores(spark, data_dir, spread=True), BLENDED_MODELS
    )
    records = [
        (stage, *(round(w, 6) for w in blend.weights), blend.threshold, blend.f1)
        for stage, blend in blends.items()
    ]
    columns_ddl = double_columns_ddl(
        [*(f"w_{model}" for model in BLENDED_MODELS), "threshold", "f1"]
    )
    return create_literal_df(spark, records, f"stage STRING, {columns_ddl}")

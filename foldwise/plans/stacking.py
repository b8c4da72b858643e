"""Jobs that build stacked ensembles from cached scores without retraining base models or modifying the caches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foldwise.functions.features import INFORMATIVE_NULL_FEATURES
from foldwise.learning.fits import FitSpec
from foldwise.learning.stacking import (
    META_LEARNER,
    compare_ensembles,
    compare_sixth,
    fit_stack,
)
from foldwise.learning.validation import CrossValidation, with_scores
from foldwise.operators import scores, strategies, thresholds
from foldwise.operators.folds import SEED
from foldwise.runtime import run_concurrently, reliable_checkpoint
from foldwise.sources.predictions import write_predictions
from foldwise.sources.schemas import ALL_MODELS, BASE_MODELS
from foldwise.sources.store import JobOutput
from foldwise.sources.tables import (
    DataDir,
    read_base_scores,
    read_oof_caches,
    read_exam_scores,
    read_table,
)


def stack_oof(spark: SparkSession, data_dir: DataDir, seed: int = SEED) -> DataFrame:
    """Compute an out-of-fold ensemble score for each cached row using a logistic meta-learner."""
    cv = CrossValidation(
        scores.join_score_caches(*read_oof_caches(spark, data_dir)), seed=seed
    )
    scored_df = with_scores(
        cv.rows, cv.cross_fit([FitSpec("score", META_LEARNER, ALL_MODELS)])
    )
    return scored_df.selectExpr("row_id", "label AS y", "fold", "score")


def reproduce_stack(
    spark: SparkSession, data_dir: DataDir, seed: int = SEED
) -> DataFrame:
    """Recompute the best F1 of each base model, the blend and the stack from cached scores, and select the ensemble."""
    ensemble_scores, _ = fit_stack(
        read_base_scores(spark, data_dir), BASE_MODELS, seed, refit=False
    )
    return compare_ensembles(ensemble_scores, BASE_MODELS)


def sixth_learner_comparison(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Test on 50 paired folds whether the sixth cached model improves the five-model stack beyond noise.

    Writes ``fold_comparison``, ``best_f1`` for the individual models and ensembles, and ``misaligned_rows``.
    """
    caches = read_oof_caches(spark, data_dir)
    comparison, best_f1 = compare_sixth(scores.join_score_caches(*caches), seed)
    output = JobOutput(spark, output_dir, "sixth_learner_comparison")
    output.publish(
        fold_comparison=comparison,
        best_f1=best_f1,
        misaligned_rows=scores.misaligned_rows(*caches),
    )
    return output.table("fold_comparison").read()


def finalize_from_cache(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Produce the final exam predictions by stacking the cached scores of all six models.

    Writes ``predictions_csv``, ``predictions``, ``prediction_rates``, ``misaligned_rows`` (excluded from
    training) and ``incomplete_rows`` (exam rows missing any of the six scores, which get no prediction).
    """
    caches = read_oof_caches(spark, data_dir)
    train = read_table(spark, data_dir, "train_rows")
    aligned_scores = scores.join_score_caches(*caches).join(
        train.select("row_id", "label"), ["row_id", "label"]
    )
    ensemble_scores, meta_model = fit_stack(aligned_scores, ALL_MODELS, seed)

    exam = read_table(spark, data_dir, "exam_rows").select(
        "row_id", *INFORMATIVE_NULL_FEATURES
    )
    exam = exam.join(read_exam_scores(spark, data_dir), "row_id", "left")
    threshold, scored_df = run_concurrently(
        spark,
        lambda: thresholds.fit_threshold(
            ensemble_scores.selectExpr("label", "stack AS score")
        ),
        lambda: reliable_checkpoint(
            with_scores(exam, [meta_model.for_any_row("score")])
        ),
    )
    predicted_df = strategies.predict(scored_df, threshold)
    predictions = predicted_df.select("row_id", "score", "threshold", "prediction")
    output = JobOutput(spark, output_dir, "finalize_from_cache")
    run_concurrently(
        spark,
        lambda: write_predictions(output, predictions),
        lambda: output.publish(
            prediction_rates=strategies.segment_rates(predicted_df).drop("model"),
            misaligned_rows=scores.misaligned_rows(*caches, train),
            incomplete_rows=scored_df.where("score IS NULL").select(
                "row_id", *ALL_MODELS
            ),
        ),
    )
    return predictions

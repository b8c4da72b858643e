"""Jobs that validate, store and transform cached out-of-fold scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foldwise.functions.features import logit, row_mean
from foldwise.operators import scores
from foldwise.operators.ordering import approximate_rank_shares, average_ranks
from foldwise.runtime import reliable_checkpoint
from foldwise.sources.schemas import ALL_MODELS, BASE_MODELS
from foldwise.sources.store import JobOutput
from foldwise.sources.tables import DataDir, read_oof_caches, read_table


def cache_alignment(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find rows that do not match between the score caches and the current training labels."""
    return scores.misaligned_rows(
        *read_oof_caches(spark, data_dir), read_table(spark, data_dir, "train_rows")
    )


def score_store_upsert(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Upsert all cached and candidate scores into the long-format ``scores`` table and summarise its contents.

    Rewriting a source replaces only that source's rows.
    """
    caches = read_oof_caches(spark, data_dir)
    output = JobOutput(spark, output_dir, "score_store")
    scores_table = output.table(
        "scores", keys=["source_name"], partition_by=["source_name"]
    )
    scores_table.add(
        scores.unpivot_scores(caches, read_table(spark, data_dir, "candidate_oof"))
    )
    return scores.source_summary(scores_table.read(), caches[0].select("row_id"))


def blend_equal(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Average the five base scores of each cached row. This equal-weight ensemble is the baseline for stacking."""
    return read_table(spark, data_dir, "base_oof").selectExpr(
        "row_id", "y", f"{row_mean(BASE_MODELS)} AS score"
    )


def meta_inputs(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Convert cached scores to log-odds and exact normalised ranks, the meta-learner's alternative inputs."""
    cached_scores = reliable_checkpoint(
        scores.join_score_caches(*read_oof_caches(spark, data_dir))
    )
    return average_ranks(cached_scores, ALL_MODELS, carry=["row_id"]).selectExpr(
        "row_id",
        "feature AS model",
        "value AS score",
        f"{logit('value')} AS logit",
        "rank_share",
    )


def approx_rank_scores(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Rank-normalise every base model's scores to within 0.002, without sorting or shuffling the rows."""
    ranked = approximate_rank_shares(
        read_table(spark, data_dir, "base_oof"), BASE_MODELS, ["row_id"]
    )
    return ranked.withColumnsRenamed({"feature": "model", "value": "score"})


def candidate_correlation(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Correlate each candidate's scores with each cached model's to assess whether it adds ensemble diversity."""
    cached_scores = scores.join_score_caches(*read_oof_caches(spark, data_dir))
    return scores.candidate_similarity(
        cached_scores, ALL_MODELS, read_table(spark, data_dir, "candidate_oof")
    )

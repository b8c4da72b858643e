"""Jobs that score new exam rows using saved hyperparameters or a saved model."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import asdict, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.features import FINAL_INPUTS, INFORMATIVE_NULL_FEATURES
from foldwise.functions.sql import number
from foldwise.learning import pretrained, settings
from foldwise.learning.feature_sets import FeatureSet
from foldwise.learning.inputs import build_fit_specs
from foldwise.learning.rows import TrainingRows
from foldwise.learning.saved import SavedModel, decision_stage, scoring_stages
from foldwise.learning.stacking import fit_stack
from foldwise.learning.trees import Boosting
from foldwise.learning.validation import train_all
from foldwise.operators import scores, strategies, thresholds
from foldwise.operators.folds import SEED
from foldwise.runtime import run_concurrently, reliable_checkpoint, create_literal_df
from foldwise.sources.parameters import Parameters, read_document, workspace_document
from foldwise.sources.predictions import write_predictions
from foldwise.sources.schemas import ALL_MODELS
from foldwise.sources.store import JobOutput
from foldwise.sources.tables import (
    DataDir,
    read_oof_caches,
    read_with_row_id,
    read_table,
)

SETTINGS_SCHEMA = "model STRING, setting STRING, value DOUBLE, applied BOOLEAN"


def _load_tuned_params(
    spark: SparkSession,
    data_dir: DataDir,
    workspace_id: int | None,
    params_path: str | None,
) -> tuple[int | None, Parameters]:
    if params_path:
        return workspace_id, read_document(spark, params_path)
    return workspace_document(read_table(spark, data_dir, "run_files"), workspace_id)


def _build_boosters(tuned_params: Parameters) -> dict[str, Boosting]:
    boosters = {}
    for model, default_booster in settings.STACK_BOOSTERS.items():
        supported_params = {
            name: value
            for name, value in (tuned_params.get(model) or {}).items()
            if settings.is_supported_parameter(name)
        }
        boosters[model] = settings.with_parameters(default_booster, supported_params)
    return boosters


def _settings_report_rows(
    boosters: Mapping[str, Boosting], tuned_params: Parameters
) -> Iterator[tuple]:
    for model, booster in boosters.items():
        yield from (
            (model, name, float(value), True) for name, value in asdict(booster).items()
        )
    for model in sorted(tuned_params.keys() - {"oof_f1"}):
        for name, value in (tuned_params[model] or {}).items():
            if model not in boosters or not settings.is_supported_parameter(name):
                yield model, name, value, False


def _fit_base_models(
    spark: SparkSession, data_dir: DataDir, boosters: Mapping[str, Boosting], seed: int
) -> SavedModel:
    """Fit the preprocessing stages and all six base models on the training rows."""
    train = read_table(spark, data_dir, "train_rows")
    feature_set = FeatureSet.named(FINAL_INPUTS)
    if train.select("label").distinct().count() < 2:
        raise ValueError("A refit needs training rows of both classes.")
    checkpoint = pretrained.choose_checkpoint(
        read_table(spark, data_dir, "network_weights"), "engineered"
    )
    preprocessor = feature_set.fit(train)
    encoder, head = pretrained.fit_encoder(preprocessor.transform(train), checkpoint)
    fit_specs = [
        *build_fit_specs(FINAL_INPUTS, boosters | settings.UNTUNED_STACK_LEARNERS),
        head,
    ]
    training_rows = TrainingRows(encoder.transform(preprocessor.transform(train)))
    fitted_models = train_all(
        training_rows, [replace(spec, seed=seed) for spec in fit_specs]
    )
    model_settings = {
        "learners": {spec.model: asdict(spec.learner) for spec in fit_specs},
        "inputs": FINAL_INPUTS,
        "seed": seed,
    }
    return SavedModel(
        [preprocessor, encoder, *scoring_stages(fitted_models)],
        list(feature_set.columns),
        model_settings,
    )


def refit_exam_scores(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    workspace_id: int | None = None,
    params_path: str | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Refit all six base models with saved hyperparameters, without tuning, and score the exam rows.

    Hyperparameters are read from ``params_path`` if given, otherwise from the latest ``tuned_params.json`` of
    ``workspace_id``, which defaults to the lowest workspace ID with a readable file. Writes ``exam_scores``, an input
    to ``finalize_from_cache``, and ``settings``, which lists the applied hyperparameters and any ignored saved ones.
    """
    workspace_id, tuned_params = _load_tuned_params(
        spark, data_dir, workspace_id, params_path
    )
    boosters = _build_boosters(tuned_params)
    output = JobOutput(spark, output_dir, "refit_exam_scores")
    scored_df = _fit_base_models(spark, data_dir, boosters, seed).predict(
        read_table(spark, data_dir, "exam_rows")
    )
    output.publish(
        exam_scores=scored_df.selectExpr(
            "row_id", *ALL_MODELS, "localtimestamp() AS scored_at"
        ),
        settings=create_literal_df(
            spark, _settings_report_rows(boosters, tuned_params), SETTINGS_SCHEMA
        ),
    )
    metadata_columns = {
        "workspace_id": F.lit(workspace_id).cast("long"),
        "n_trees": F.lit([booster.n_trees for booster in boosters.values()]),
        "max_depths": F.lit([booster.max_depth for booster in boosters.values()]),
    }
    return (
        output.table("exam_scores")
        .read()
        .drop("scored_at")
        .withColumns(metadata_columns)
    )


def save_stack(
    spark: SparkSession,
    data_dir: DataDir,
    model_dir: str,
    output_dir: str | None = None,
    workspace_id: int | None = None,
    params_path: str | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Fit the six base models and the meta-model, and save them to ``model_dir`` with preprocessing and threshold.

    The base models are fitted as in ``refit_exam_scores``; the meta-model and its threshold are fitted on the cached
    rows that match the current labels. No exam rows are read. Writes ``misaligned_rows`` and ``settings``, and
    returns the ``settings`` report.
    """
    workspace_id, tuned_params = _load_tuned_params(
        spark, data_dir, workspace_id, params_path
    )
    boosters = _build_boosters(tuned_params)
    output = JobOutput(spark, output_dir, "save_stack")
    caches = read_oof_caches(spark, data_dir)
    train = read_table(spark, data_dir, "train_rows")
    report = create_literal_df(
        spark, _settings_report_rows(boosters, tuned_params), SETTINGS_SCHEMA
    )

    def fit_meta_stages() -> list:
        aligned_scores = scores.join_score_caches(*caches).join(
            train.select("row_id", "label"), ["row_id", "label"]
        )
        ensemble_scores, meta_model = fit_stack(aligned_scores, ALL_MODELS, seed)
        threshold = thresholds.fit_threshold(
            ensemble_scores.selectExpr("label", "stack AS score")
        )
        return [
            *scoring_stages([meta_model]),
            decision_stage("stack", number(threshold)),
        ]

    base_pipeline, meta_stages, _ = run_concurrently(
        spark,
        lambda: _fit_base_models(spark, data_dir, boosters, seed),
        fit_meta_stages,
        lambda: output.publish(
            settings=report, misaligned_rows=scores.misaligned_rows(*caches, train)
        ),
    )
    model_settings = base_pipeline.settings | {"workspace_id": workspace_id}
    SavedModel(
        [*base_pipeline.stages, *meta_stages],
        base_pipeline.columns,
        model_settings,
        INFORMATIVE_NULL_FEATURES,
        ALL_MODELS,
    ).save(spark, model_dir)
    return report


def score_saved_model(
    spark: SparkSession,
    data_dir: DataDir,
    model_dir: str,
    output_dir: str | None = None,
    table: str = "exam_rows",
) -> DataFrame:
    """Run batch inference on a table with the model saved in ``model_dir``, without refitting.

    Reads only the table and the model, and does not modify the model. Writes ``predictions_csv``, ``predictions``,
    and ``prediction_rates`` segmented by label-dependent missingness.
    """
    model = SavedModel.load(spark, model_dir)
    output = JobOutput(spark, output_dir, "score_saved_model")
    output_columns = [
        "row_id",
        *model.score_columns,
        "score",
        "threshold",
        "prediction",
    ]
    predicted_df = reliable_checkpoint(
        model.predict(read_with_row_id(spark, data_dir, table)).select(
            *output_columns, "gap_values"
        )
    )
    segment_exprs = {
        name: f"gap_values[{i}]" for i, name in enumerate(model.gap_columns)
    }
    run_concurrently(
        spark,
        lambda: write_predictions(output, predicted_df.select(output_columns)),
        lambda: output.publish(
            prediction_rates=strategies.segment_rates(
                predicted_df, gaps=segment_exprs
            ).drop("model")
        ),
    )
    return predicted_df.select(output_columns)


def score_saved_stack(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    workspace_id: int | None = None,
    params_path: str | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Save the six-model stack to the ``model`` directory with ``save_stack``, then reload it to score the exam rows."""
    job_dir = JobOutput(spark, output_dir, "score_saved_stack").folder
    save_stack(
        spark, data_dir, f"{job_dir}/model", job_dir, workspace_id, params_path, seed
    )
    return score_saved_model(spark, data_dir, f"{job_dir}/model", job_dir)

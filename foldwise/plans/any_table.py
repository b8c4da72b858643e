"""Model training on labelled tables with arbitrary column names."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from foldwise.functions.sql import with_derived_columns, number, quoted, text
from foldwise.learning import settings
from foldwise.learning.feature_sets import FeatureSet
from foldwise.learning.fits import Learner
from foldwise.learning.inputs import build_fit_specs
from foldwise.learning.saved import SavedModel, decision_stage, scoring_stages
from foldwise.learning.validation import CrossValidation
from foldwise.operators import strategies, thresholds
from foldwise.operators.discovery import DiscoveredDataset
from foldwise.operators.folds import SEED
from foldwise.plans.profiling import SOURCES, Source, build_source_dictionary
from foldwise.runtime import run_concurrently, union_all
from foldwise.sources.predictions import write_predictions
from foldwise.sources.store import JobOutput
from foldwise.sources.tables import DataDir, read_with_row_id

RESULT_COLUMNS = (
    "source_name",
    "split",
    "row_id",
    "label",
    "fold",
    "n_inputs",
    "score",
    "threshold",
    "prediction",
)


def _check_classes(train: DataFrame, source: Source) -> None:
    label = quoted(source.label)
    count_exprs = (
        f"count_if(try_cast({label} AS DOUBLE) = {value})" for value in (0, 1)
    )
    n_negative, n_positive, n_labelled = train.selectExpr(
        *count_exprs, f"count({label})"
    ).first()
    if n_negative + n_positive < n_labelled:
        raise ValueError(
            f"The column {source.label} of {source.table} holds other labels than 0 and 1."
        )
    if not (n_negative and n_positive):
        raise ValueError(
            f"Training needs rows of both classes, but {source.table} has only one or none."
        )


def _train_source(
    spark: SparkSession,
    data_dir: DataDir,
    output: JobOutput,
    source_name: str,
    source: Source,
    features: Sequence[str] | None,
    learner: Learner,
    seed: int,
) -> DataFrame:
    train, exam = (
        read_with_row_id(spark, data_dir, table)
        for table in (source.table, source.exam_table)
    )
    dataset = DiscoveredDataset(train, exam, source.label)
    _check_classes(train, source)
    dictionary, _ = build_source_dictionary(source_name, dataset)
    feature_set = FeatureSet.from_dictionary(dictionary, features)
    labelled = train.selectExpr(
        "row_id",
        f"int({quoted(source.label)}) AS _label",
        *map(quoted, feature_set.columns),
    )
    labelled = labelled.where("_label IS NOT NULL")
    preprocessor = feature_set.fit(labelled)

    (fit_spec,) = build_fit_specs(feature_set.inputs, {"score": learner})
    preprocessed = preprocessor.transform(labelled).selectExpr(
        "row_id", "_label AS label", *fit_spec.inputs
    )
    cv = CrossValidation(preprocessed, seed=seed)
    fold_models, refitted_models = cv.cross_fit_and_refit([fit_spec])
    oof_scores = cv.score_columns(fold_models).select(
        "row_id", "label", "fold", "score"
    )
    oof_scores = output.table("oof_scores").replace(oof_scores).read()
    threshold = thresholds.fit_threshold(oof_scores)

    null_flagged_columns = [
        column
        for column, alias in feature_set.columns.items()
        if f"{alias}_missing" in feature_set.inputs
    ]
    metadata = {
        "inputs": feature_set.formulas,
        "columns": feature_set.columns,
        "learner": repr(learner),
        "seed": seed,
    }
    stages = [
        preprocessor,
        *scoring_stages(refitted_models),
        decision_stage("score", number(threshold)),
    ]
    model = SavedModel(
        stages, list(feature_set.columns), metadata, null_flagged_columns
    )
    predictions = model.predict(exam.dropDuplicates(["row_id"])).select(
        "row_id", "score", "threshold", "prediction"
    )
    run_concurrently(
        spark,
        lambda: model.save(spark, f"{output.folder}/model"),
        lambda: write_predictions(output, predictions),
        lambda: output.publish(feature_dictionary=dictionary),
    )
    splits = [
        with_derived_columns(
            strategies.predict(oof_scores, threshold), split="'train'"
        ),
        with_derived_columns(
            output.table("predictions").read(),
            split="'exam'",
            label="int(NULL)",
            fold="int(NULL)",
        ),
    ]
    return with_derived_columns(
        union_all(splits),
        source_name=text(source_name),
        n_inputs=str(len(fit_spec.inputs)),
    ).select(*RESULT_COLUMNS)


def train_any_table(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    table: str | None = None,
    label: str = "label",
    exam_table: str = "exam_rows",
    features: Sequence[str] | None = None,
    learner: Learner = settings.STANDARD_BOOSTER,
    seed: int = SEED,
) -> DataFrame:
    """Discover and preprocess a labelled table's features, score it out-of-fold, refit, and predict its exam table.

    Features are preprocessed according to ``feature_dictionary``, with a missing-value indicator for each column
    with missing values; ``features`` selects a subset. Rows of a CSV file without ``row_id`` are numbered from 0.
    If ``table`` is omitted, one model is trained on the training rows and another on the score cache. Exam values
    affect only their own scores and never leak into training.

    Each source writes ``feature_dictionary``, the ``oof_scores`` cache, ``predictions``, ``predictions_csv`` and
    ``model`` to a directory named after it. ``score_saved_model`` can apply the saved model to new tables.
    """
    sources = {table: Source(table, label, exam_table)} if table else SOURCES
    output_root = JobOutput(spark, output_dir, "train_any_table").folder

    def run_training(source_name: str) -> DataFrame:
        output = JobOutput(spark, f"{output_root}/{source_name}", source_name)
        return _train_source(
            spark,
            data_dir,
            output,
            source_name,
            sources[source_name],
            features,
            learner,
            seed,
        )

    return union_all(
        run_concurrently(
            spark, *(partial(run_training, source_name) for source_name in sources)
        )
    )

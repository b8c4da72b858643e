"""Evaluate user-defined experiments against the leakage and noise gates.

An experiment has an ID, a hypothesis and an implementation. A ``NewScoresExperiment`` adds score columns to the stack,
and a ``MetaLearnerExperiment`` changes how the cached scores are combined. See ``EXAMPLE_EXPERIMENTS`` for usage.
"""

from __future__ import annotations

import json
import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.features import CLEAN_FEATURES, with_squares
from foldwise.functions.gates import Rule
from foldwise.functions.sql import quoted
from foldwise.learning.fits import FitSpec, Learner
from foldwise.learning.inputs import prepare_model_inputs
from foldwise.learning.logistic import Logistic
from foldwise.learning.stacking import (
    GATE_FIGURES,
    LEAKAGE_AND_NOISE_RULES,
    META_LEARNER,
    NOISE_RULES,
    Trial,
    failed_trials,
    gate_trials,
    with_baseline,
)
from foldwise.learning.validation import CrossValidation
from foldwise.operators.folds import SEED, with_fold_columns
from foldwise.operators.preparation import build_inputs, fit_standard_scales, rescale
from foldwise.operators.scores import rank_shares
from foldwise.runtime import (
    run_concurrently,
    reliable_checkpoint,
    materialize_summary,
    union_all,
)
from foldwise.sources import files
from foldwise.sources.schemas import ALL_MODELS
from foldwise.sources.score_cache import ScoreCache
from foldwise.sources.store import JobOutput
from foldwise.sources.tables import DataDir, read_table
from foldwise.sources.trial_records import new_run_id, record_trials

log = logging.getLogger(__name__)

MAX_CONCURRENT_EXPERIMENTS = 4


def _join_experiment_scores(
    baseline: DataFrame,
    experiment_scores: DataFrame,
    store: Callable[[DataFrame], DataFrame],
) -> tuple[DataFrame, tuple[str, ...]]:
    """Store experiment scores, join them to the baseline under SQL-safe aliases and validate their completeness."""
    score_columns = [
        name
        for name in experiment_scores.columns
        if name not in ("row_id", "label", "fold")
    ]
    if not score_columns:
        raise ValueError("The experiment gave no column besides row_id, label and fold")
    aliases = tuple(f"offered_{i}" for i in range(len(score_columns)))
    score_exprs = (F.col(quoted(name)).cast("double") for name in score_columns)
    stored_scores = store(
        experiment_scores.select(F.col("row_id").cast("long"), *score_exprs)
    )
    joined_df = baseline.join(stored_scores.toDF("row_id", *aliases), "row_id", "left")
    is_finite = " AND ".join(f"abs({name}) < double('inf')" for name in aliases)
    coverage = joined_df.groupBy("row_id").agg(
        F.expr(f"count(*) = 1 AND count_if({is_finite}) = 1 AS is_covered")
    )
    if n_uncovered := coverage.where("NOT is_covered").count():
        raise ValueError(
            f"Values are absent, repeated or not finite for {n_uncovered} cached rows"
        )
    return joined_df, aliases


@dataclass(frozen=True)
class NewScoresExperiment:
    """An experiment that adds score columns to the stack. It must pass the leakage gate and both noise gates.

    ``scores`` receives all training rows with their ``label`` and ``fold``. It returns ``row_id`` and one or more
    out-of-fold score columns. Only the first score column is checked for correlation with the cached models.
    """

    id: str
    hypothesis: str
    scores: Callable[[DataFrame], DataFrame]

    def columns(self, train: DataFrame, cached_scores: DataFrame) -> DataFrame:
        return self.scores(train)

    def trial(
        self, run_id: str, columns: tuple[str, ...]
    ) -> tuple[Trial, Sequence[Rule]]:
        return (
            Trial(run_id, (*ALL_MODELS, *columns), new_column=columns[0]),
            LEAKAGE_AND_NOISE_RULES,
        )


@dataclass(frozen=True)
class MetaLearnerExperiment:
    """An experiment that changes how the cached scores are combined. It must pass both noise gates.

    ``transform`` receives ``row_id`` and the six scores, but no labels. It returns ``row_id`` and the learner's inputs.
    """

    id: str
    hypothesis: str
    learner: Learner = META_LEARNER
    transform: Callable[[DataFrame], DataFrame] | None = None

    def columns(self, train: DataFrame, cached_scores: DataFrame) -> DataFrame:
        return self.transform(cached_scores) if self.transform else cached_scores

    def trial(
        self, run_id: str, columns: tuple[str, ...]
    ) -> tuple[Trial, Sequence[Rule]]:
        return Trial(run_id, columns, self.learner), NOISE_RULES


Experiment = NewScoresExperiment | MetaLearnerExperiment


def _linear_on_clean_features(train: DataFrame) -> DataFrame:
    inputs = with_squares(CLEAN_FEATURES)
    imputed_df = prepare_model_inputs(train, CLEAN_FEATURES, ["fold"])
    expanded_df = build_inputs(imputed_df, inputs, ["row_id", "label", "fold"])
    cv = CrossValidation(
        rescale(expanded_df, inputs, fit_standard_scales(expanded_df, inputs))
    )
    return cv.held_out_scores(
        [FitSpec("linear", Logistic(balanced=True), inputs)]
    ).select("row_id", "score")


def _failing_example(train: DataFrame) -> DataFrame:
    raise NotImplementedError("this example fails on purpose")


EXAMPLE_EXPERIMENTS = (
    NewScoresExperiment(
        "linear_clean",
        "A linear model errs on other rows than the trees do.",
        _linear_on_clean_features,
    ),
    MetaLearnerExperiment(
        "rank_c10",
        "Ranks even out the models' calibration, so the stack needs less regularisation.",
        replace(META_LEARNER, c=10),
        partial(rank_shares, models=ALL_MODELS),
    ),
    NewScoresExperiment(
        "label_copy",
        "The gates catch a leak.",
        lambda train: train.selectExpr("row_id", "label AS score"),
    ),
    NewScoresExperiment(
        "broken",
        "A failing experiment is recorded and stops no other.",
        _failing_example,
    ),
)


def _run_experiment(
    experiment: Experiment, train: DataFrame, baseline: DataFrame, cache: ScoreCache
) -> DataFrame:
    spark = train.sparkSession
    run_id = new_run_id(experiment.id)
    start_time = time.monotonic()
    config = {
        "id": experiment.id,
        "hypothesis": experiment.hypothesis,
        "experiment_type": type(experiment).__name__,
    }
    files.write_text_atomic(
        spark, f"{cache.output.folder}/runs/{run_id}/config.json", json.dumps(config)
    )
    try:
        experiment_scores = experiment.columns(
            train, baseline.select("row_id", *ALL_MODELS)
        )
        joined_df, columns = _join_experiment_scores(
            baseline, experiment_scores, partial(cache.store, f"runs/{run_id}/scores")
        )
        trial, rules = experiment.trial(run_id, columns)
        result = gate_trials(joined_df, ALL_MODELS, [trial], rules, cache.seed)
    except Exception as exc:
        log.warning("The experiment %s failed: %s", experiment.id, exc)
        result = failed_trials(spark, {run_id: f"{type(exc).__name__}: {exc}"})
    runtime_s = time.monotonic() - start_time
    metadata = {
        "experiment_id": experiment.id,
        "hypothesis": experiment.hypothesis,
        "runtime_s": runtime_s,
    }
    return result.withColumns({name: F.lit(value) for name, value in metadata.items()})


def run_own_experiments(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    experiments: Sequence[Experiment] = EXAMPLE_EXPERIMENTS,
    seed: int = SEED,
) -> DataFrame:
    """Evaluate user-defined experiments against the gates and record each one's hypothesis, runtime and decision.

    All experiments are compared with the same baseline stack, on the training rows whose label matches both caches.
    An experiment that raises, or lacks a valid score for any of those rows, is recorded as an ERROR with the error
    message and does not stop the others.

    Each experiment gets a new directory under ``runs`` with its ``config.json``, ``scores`` and trial records.
    Those that reach gate evaluation are added to the ``leaderboard``. The caches and earlier runs are not modified.
    """
    if not experiments or len({experiment.id for experiment in experiments}) < len(
        experiments
    ):
        raise ValueError("Give at least one experiment, and each its own id.")
    cache = ScoreCache(
        JobOutput(spark, output_dir, "run_own_experiments"), data_dir, seed
    )
    labelled_df = read_table(spark, data_dir, "train_rows")
    train, baseline = run_concurrently(
        spark,
        lambda: reliable_checkpoint(with_fold_columns(labelled_df, seed=seed)),
        lambda: cache.store(
            "baseline", with_baseline(cache.aligned(labelled_df), ALL_MODELS, seed)
        ),
    )
    tasks = (
        partial(_run_experiment, experiment, train, baseline, cache)
        for experiment in experiments
    )
    results = materialize_summary(
        union_all(run_concurrently(spark, *tasks, at_once=MAX_CONCURRENT_EXPERIMENTS))
    )
    record_trials(cache.output, results, ranked="decision != 'ERROR'")
    n_rows_expr = f"{baseline.count()}L AS n_rows"
    return results.selectExpr(
        "experiment_id", "hypothesis", n_rows_expr, "corr_max", *GATE_FIGURES
    )

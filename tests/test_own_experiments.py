"""User-defined experiments match reference stacking metrics, and their failures are isolated."""

import json
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from foldwise.functions.features import CLEAN_FEATURES, with_squares
from foldwise.learning import spark_ml
from foldwise.learning.trees import Boosting
from foldwise.plans.own_experiments import (
    EXAMPLE_EXPERIMENTS,
    MetaLearnerExperiment,
    NewScoresExperiment,
    run_own_experiments,
)
from foldwise.sources.schemas import ALL_MODELS
from tests.support import (
    read_consistent_oof_cache,
    run_reference_sql,
    reference_oof_scores,
    reference_fold_f1,
    load,
    read_output_table,
)


def test_example_experiments_match_reference_stacks(spark, sample_dir, out):
    results = (
        run_own_experiments(spark, sample_dir, out)
        .toPandas()
        .set_index("experiment_id")
    )
    scaled = (
        run_reference_sql("scale_standard_poly", sample_dir)
        .to_pandas()
        .query("split == 'train'")
    )
    new_scores = reference_oof_scores(
        scaled, with_squares(CLEAN_FEATURES), balanced=True
    )
    linear_oof = scaled[["row_id", "label"]].assign(new=new_scores)
    cache = read_consistent_oof_cache(sample_dir).merge(linear_oof)
    models = list(ALL_MODELS)

    def compute_mean_f1(
        pdf: pd.DataFrame, input_columns: list[str], c: float = 1.0
    ) -> float:
        return reference_fold_f1(
            pdf, reference_oof_scores(pdf, input_columns, c=c, standardise=True)
        )[:5].mean()

    ranked = cache.assign(**cache[models].rank(pct=True))
    np.testing.assert_allclose(
        results.baseline_mean.drop("broken"), compute_mean_f1(cache, models)
    )
    assert results.candidate_mean["linear_clean"] == pytest.approx(
        compute_mean_f1(cache, [*models, "new"])
    )
    assert results.candidate_mean["rank_c10"] == pytest.approx(
        compute_mean_f1(ranked, models, c=10)
    )
    assert results.corr_max["linear_clean"] == pytest.approx(
        cache[models].corrwith(cache.new).max()
    )
    assert np.isnan(results.corr_max["rank_c10"]) and set(results.n_rows) == {
        len(cache)
    }
    assert list(results.decision[["label_copy", "broken"]]) == [
        "SAFETY_BLOCKED",
        "ERROR",
    ]
    assert results.loc["broken", "corr_max":"collapses"].isna().all()

    leaderboard = read_output_table(spark, out, "leaderboard")
    assert sorted(leaderboard.hypothesis) == sorted(
        example.hypothesis for example in EXAMPLE_EXPERIMENTS[:3]
    )
    assert leaderboard.runtime_s.min() > 0
    configs = [
        json.loads(path.read_text()) for path in Path(out).glob("runs/*/config.json")
    ]
    assert {
        config["id"]: config["hypothesis"] for config in configs
    } == results.hypothesis.to_dict()


def test_failures_are_recorded_and_previous_runs_are_preserved(spark, sample_dir, out):
    def make_scorer(score_expr: str, copies: int = 1):
        return lambda train_df: train_df.selectExpr(
            "row_id", f"explode(array_repeat({score_expr}, {copies})) AS `my.score`"
        )

    tree_experiment = MetaLearnerExperiment(
        "../trees", "Trees can combine the scores.", Boosting(20, 2, 0.1, 1)
    )
    failing_experiments = [
        NewScoresExperiment(
            "late", "h", make_scorer("double(raise_error('inside a task'))")
        ),
        NewScoresExperiment("gaps", "h", make_scorer("f11")),
        NewScoresExperiment("twice", "h", make_scorer("0.5D", copies=2)),
        MetaLearnerExperiment(
            "learner", "h", spark_ml.Classifier(lambda n_rows: 1 / 0)
        ),
    ]
    standalone_rows = run_own_experiments(
        spark, sample_dir, out, [tree_experiment]
    ).collect()
    tree_row, *failed_rows = run_own_experiments(
        spark, sample_dir, out, [tree_experiment, *failing_experiments]
    ).collect()
    assert (
        [tree_row] == standalone_rows
        and 0.5 < tree_row.candidate_mean < 0.85
        and {row.decision for row in failed_rows} == {"ERROR"}
    )
    reasons = " ".join(read_output_table(spark, out, "decisions").reason)
    assert (
        "inside a task" in reasons
        and "ZeroDivisionError" in reasons
        and reasons.count("absent, repeated") == 2
    )
    assert (
        len(read_output_table(spark, out, "leaderboard")) == 2
        and len(list(Path(out).glob("runs/*"))) == 6
    )
    assert len(list(Path(out).glob("current_cache/*"))) == 1 and tree_row.n_rows < len(
        load(sample_dir, "train_rows")
    )

"""Learners recover known signal, never train on held-out rows and are independent of partitioning."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import RandomForestClassifier

from foldwise.learning import settings, spark_ml
from foldwise.learning.fits import FitSpec
from foldwise.learning.logistic import Logistic
from foldwise.learning.rows import TrainingRows
from foldwise.learning.trees import Boosting, Forest
from foldwise.learning.validation import CrossValidation, train_all, with_scores
from tests.support import reference_roc_auc, reference_oof_scores

INPUT_COLUMNS = ("a", "b", "noise", "constant")


@pytest.fixture(scope="module")
def frame() -> pd.DataFrame:
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(rng.normal(size=(4000, 3)), columns=INPUT_COLUMNS[:3]).assign(
        constant=0.1, row_id=range(4000)
    )
    pdf["chance"] = 1 / (1 + np.exp(4.5 - 1.5 * pdf.a**2 - pdf.b))
    return pdf.assign(
        label=(rng.random(4000) < pdf.chance).astype("int32"),
        fold=(pdf.row_id % 5).astype("int32"),
    )


@pytest.fixture(scope="module")
def validation(spark, frame) -> CrossValidation:
    return CrossValidation(spark.createDataFrame(frame))


def collect_oof_scores(validation: CrossValidation, models) -> pd.DataFrame:
    return (
        validation.score_columns(validation.cross_fit(models))
        .toPandas()
        .sort_values("row_id", ignore_index=True)
    )


def test_tree_splits_find_signal_present_only_in_last_partition(spark, monkeypatch):
    monkeypatch.setattr("foldwise.learning.growth.MOST_PART_ROWS", 100)
    df = (
        spark.range(6999)
        .selectExpr("id AS row_id", "randn(1) AS a", "randn(2) AS b")
        .repartition(70, "row_id")
    )
    training = TrainingRows(
        df.selectExpr("*", "int(spark_partition_id() = 69 AND b > 0) AS label")
    )
    learners = [Boosting(5, 1, column_share=1), Forest(5, 1, split_inputs=2)]
    for model in train_all(
        training, [FitSpec("x", learner, ("a", "b")) for learner in learners]
    ):
        assert model.predictor.importances.tolist() == [0, 1]


def test_leaf_values_are_computed_from_all_rows(spark, frame):
    training = TrainingRows(
        spark.createDataFrame(frame.assign(is_high=1.0 * (frame.b > 0)))
    )
    booster = Boosting(20, 1, learning_rate=0.25, positive_weight=1, subsample=1, l2=0)
    scored = with_scores(
        training.rows, train_all(training, [FitSpec("x", booster, ("is_high",))])
    ).toPandas()
    np.testing.assert_allclose(
        scored.x, scored.groupby("is_high").label.transform("mean"), rtol=1e-4
    )


@pytest.mark.parametrize(
    "options",
    [{}, {"c": 0.01, "standardise": True}, {"balanced": True, "standardise": True}],
)
def test_logistic_regression_converges_to_exact_optimum(validation, frame, options):
    scored = collect_oof_scores(
        validation, [FitSpec("score", Logistic(**options), INPUT_COLUMNS)]
    )
    np.testing.assert_allclose(
        scored.score,
        reference_oof_scores(frame, INPUT_COLUMNS, frame.fold, **options),
        atol=1e-8,
    )


def test_per_task_estimates_reduce_passes_over_data(validation, monkeypatch):
    calls = []
    original_total = validation.training.total
    monkeypatch.setattr(
        validation.training,
        "total",
        lambda *args: calls.append(args) or original_total(*args),
    )
    validation.cross_fit([FitSpec("score", Logistic(), ("chance", "b"))])
    assert len(calls) <= 6


def test_biased_per_task_estimates_do_not_change_optimum(spark):
    # Simpson's paradox: the input and label correlate negatively within each partition but positively overall.
    df = spark.range(0, 2000, 1, 2).selectExpr(
        "id AS row_id", "id DIV 1000 AS part", "randn(1) AS wobble"
    )
    df = df.selectExpr(
        "row_id", "20 * part + wobble AS a", "int(wobble < 2 * part - 1) AS label"
    )
    scored = collect_oof_scores(
        CrossValidation(df.withColumn("fold", df.row_id % 5)),
        [FitSpec("x", Logistic(), ("a",))],
    )
    np.testing.assert_allclose(
        scored.x, reference_oof_scores(scored, ("a",), scored.fold), atol=1e-8
    )


def test_forest_averages_unequal_tree_batches_correctly(spark, frame):
    training = TrainingRows(spark.createDataFrame(frame.assign(a=frame.label)))
    models = train_all(training, [FitSpec("x", Forest(61, 1), ("a",))])
    assert with_scores(training.rows, models).where("abs(x - label) > 1e-9").isEmpty()


def test_spark_ml_classifiers_are_supported_and_match_builtin_logistic_regression(
    validation,
):
    forest = spark_ml.Classifier(lambda _: RandomForestClassifier())
    learners = {
        "ours": Logistic(0.01, balanced=True),
        "theirs": spark_ml.logistic(0.01),
        "trees": forest,
    }
    scored = collect_oof_scores(
        validation,
        [
            FitSpec(name, learner, INPUT_COLUMNS[:3])
            for name, learner in learners.items()
        ],
    )
    np.testing.assert_allclose(scored.ours, scored.theirs, atol=1e-3)
    assert reference_roc_auc(scored.label, scored.trees) > 0.88


def test_single_class_training_fold_yields_missing_scores(spark):
    df = spark.range(40).selectExpr(
        "id AS row_id", "int(id = 0) AS label", "id / 40 AS a"
    )
    scored = collect_oof_scores(
        CrossValidation(df), [FitSpec("score", Logistic(), ("a",))]
    )
    assert scored.score.isna().equals(scored.fold == scored.fold[0])


@pytest.mark.parametrize(
    "value",
    [
        "IF(label = 1, NULL, element_at(array(-1e39, -1.7976931348623157e308, 0D), int(id % 3) + 1))",
        "1e9 + label / 8",
    ],
    ids=["gaps against the lowest values", "small steps on a large offset"],
)
def test_single_split_separates_classes_on_edge_case_values(spark, value):
    training = TrainingRows(
        spark.range(400).selectExpr(
            "id AS row_id", "int(id % 4 = 0) AS label", f"{value} AS a"
        )
    )
    stumps = train_all(
        training,
        [FitSpec("score", Boosting(50, 1, positive_weight=1, column_share=1), ("a",))],
    )
    assert (
        with_scores(training.rows, stumps).where("abs(score - label) > 0.2").isEmpty()
    )


def test_budget_scales_tree_counts_in_search_spaces():
    spaces = settings.scale_search_spaces(settings.STACK_SPACES, 0.1)
    n_trees_bounds = [
        [space.at(np.full(len(space.ranges), bound)).n_trees for bound in (0, 1)]
        for space in spaces.values()
    ]
    assert n_trees_bounds == [[20, 70], [20, 70], [20, 60]]


def test_with_parameters_accepts_aliases_from_other_libraries():
    booster = settings.with_parameters(
        Boosting(),
        {"n_estimators": 50.0, "depth": 3, "reg_lambda": None, "subsample": 1},
    )
    assert booster == Boosting(n_trees=50, max_depth=3, subsample=1.0) and isinstance(
        booster.n_trees, int
    )
    with pytest.raises(ValueError, match="unheard_of"):
        settings.with_parameters(Boosting(), {"unheard_of": 1})

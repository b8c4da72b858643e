"""Trees trained in shared passes match a recursive reference booster, regardless of partitioning or fit batching."""

from dataclasses import replace
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pandas as pd
import pytest

from foldwise.learning.binning import FineBins, TrainingView, bin_edges, to_bins
from foldwise.learning.fits import FitSpec, sigmoid
from foldwise.learning.growth import TreeTrainer
from foldwise.learning.rows import TrainingRows
from foldwise.learning.spark_ml import GradientBoosted
from foldwise.learning.trees import Boosting, Forest
from foldwise.learning.validation import CrossValidation, train_all, with_scores

INPUT_COLUMNS = ("a", "b", "c", "noise")


@pytest.fixture(scope="module")
def frame() -> pd.DataFrame:
    """Generate training data with low-cardinality features, so each distinct value gets its own bin."""
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(
        (4 * rng.normal(size=(3000, 4))).round().clip(-12, 12) / 4,
        columns=INPUT_COLUMNS,
    )
    label = rng.random(3000) < sigmoid(1.5 * pdf.a**2 + pdf.b * (1 + pdf.c) - 4)
    pdf = pdf.assign(
        label=label.astype("int32"),
        row_id=range(3000),
        fold=np.arange(3000, dtype="int32") % 5,
    )
    return pdf.assign(c=pdf.c.mask(rng.random(3000) < 0.1 + 0.2 * label))


@pytest.fixture(scope="module")
def training(spark, frame) -> TrainingRows:
    return TrainingRows(spark.createDataFrame(frame).replace(float("nan"), None))


@pytest.fixture
def passes(monkeypatch) -> list[tuple[dict, dict]]:
    """Record the finished and growing tree groups of each training pass."""
    calls, run_pass = [], TreeTrainer._pass
    monkeypatch.setattr(
        TreeTrainer,
        "_pass",
        lambda self, *groups: calls.append(groups) or run_pass(self, *groups),
    )
    return calls


def reference_tree_predictions(
    features: np.ndarray,
    neg_grad: np.ndarray,
    hess: np.ndarray,
    depth: int,
    booster: Boosting,
) -> np.ndarray:
    def soft_threshold_gradient(mask: np.ndarray) -> float:
        return np.sign(neg_grad[mask].sum()) * max(
            abs(neg_grad[mask].sum()) - booster.l1, 0
        )

    def score_leaf(mask: np.ndarray) -> float:
        return soft_threshold_gradient(mask) ** 2 / (hess[mask].sum() + booster.l2) / 2

    all_rows = np.ones(len(neg_grad), bool)
    splits = (
        [
            column <= threshold
            for column in features.T
            for threshold in np.unique(column)
        ]
        if depth
        else []
    )
    valid_splits = [
        left
        for left in splits
        if min(hess[left].sum(), hess[~left].sum()) >= booster.min_child_weight
    ]
    left = max(
        valid_splits,
        key=lambda left: score_leaf(left) + score_leaf(~left),
        default=all_rows,
    )
    values = np.full(
        len(neg_grad),
        np.clip(soft_threshold_gradient(all_rows) / (hess.sum() + booster.l2), -4, 4),
    )
    if score_leaf(left) + score_leaf(~left) - score_leaf(all_rows) > booster.gamma:
        for mask in (left, ~left):
            values[mask] = reference_tree_predictions(
                features[mask], neg_grad[mask], hess[mask], depth - 1, booster
            )
    return values


def reference_boosting_scores(frame: pd.DataFrame, booster: Boosting) -> np.ndarray:
    """Fit standard sequential gradient boosting with fold 0 held out and return scores for all rows."""
    features = frame[list(INPUT_COLUMNS)].fillna(-np.inf).to_numpy()
    labels = frame.label.to_numpy()
    weights = (
        np.where(labels, booster.positive_weight, 1) * (frame.fold != 0).to_numpy()
    )
    margins = np.full(
        len(frame), np.log((weights @ labels + 0.5) / (weights @ (1 - labels) + 0.5))
    )
    for _ in range(booster.n_trees):
        p = sigmoid(margins)
        preds = reference_tree_predictions(
            features,
            weights * (labels - p),
            weights * p * (1 - p),
            booster.max_depth,
            booster,
        )
        margins += booster.learning_rate * preds
    return sigmoid(margins)


def score_with_fold_0_held_out(training: TrainingRows, learners: dict) -> pd.DataFrame:
    trained = train_all(
        training,
        [
            FitSpec(name, learner, INPUT_COLUMNS, fold=0)
            for name, learner in learners.items()
        ],
    )
    scored_df = with_scores(
        training.rows, [result.for_any_row(result.fit.model) for result in trained]
    )
    return scored_df.toPandas().sort_values("row_id", ignore_index=True)


def log_loss(pdf: pd.DataFrame, scores: pd.Series) -> float:
    return -np.log(np.where(pdf.label, scores[pdf.index], 1 - scores[pdf.index])).mean()


def test_sequential_boosting_matches_reference_for_each_regulariser(training, frame):
    base = Boosting(4, 3, 0.4, 3, subsample=1, column_share=1, one_by_one=True)
    boosters = {
        "plain": base,
        "leaves": replace(base, min_child_weight=30),
        "gain": replace(base, gamma=8),
    }
    boosters["values"] = replace(base, l1=5, l2=20)
    scored = score_with_fold_0_held_out(training, boosters)
    for name, booster in boosters.items():
        np.testing.assert_allclose(
            scored[name], reference_boosting_scores(frame, booster), atol=1e-5
        )
        assert name == "plain" or (scored[name] - scored.plain).abs().max() > 0.01


def test_learning_rates_give_distinct_models_close_to_sequential_boosting(
    training, frame
):
    boosters = {
        f"ours_{i}": Boosting(100, 2, rate, 1)
        for i, rate in enumerate((0.05, 0.1, 0.15))
    }
    spark_gbts = {
        f"spark_{name}": GradientBoosted(100, 2, gbt.learning_rate, 1)
        for name, gbt in boosters.items()
    }
    scored = score_with_fold_0_held_out(training, boosters | spark_gbts)
    train_pdf = frame[frame.fold != 0]
    test_pdf = frame[frame.fold == 0]
    for name, booster in boosters.items():
        loss = log_loss(test_pdf, scored[name])
        assert loss == pytest.approx(
            log_loss(test_pdf, scored[f"spark_{name}"]), rel=0.1
        )
        assert loss == pytest.approx(
            log_loss(test_pdf, pd.Series(reference_boosting_scores(frame, booster))),
            rel=0.1,
        )
    low_lr_loss, mid_lr_loss, high_lr_loss = (
        log_loss(train_pdf, scored[name]) for name in boosters
    )
    assert low_lr_loss > 1.03 * mid_lr_loss and mid_lr_loss > 1.03 * high_lr_loss


def test_model_is_independent_of_partitioning_and_concurrent_fits(
    training, monkeypatch
):
    fits = [
        FitSpec("boosted", Boosting(12, 3, 0.25, min_leaf_rows=20), INPUT_COLUMNS),
        FitSpec("forest", Forest(6, 4), INPUT_COLUMNS[1:]),
    ]
    batched_results = train_all(
        training,
        [*fits, *FitSpec("other", Boosting(5, 2), INPUT_COLUMNS[::-1]).per_fold()],
    )
    monkeypatch.setattr("foldwise.learning.growth.MOST_PART_ROWS", 600)
    monkeypatch.setattr("foldwise.operators.sums.FAN_IN", 3)
    for partitioned, expected in zip(train_all(training, fits), batched_results):
        assert partitioned.predictor.groves == expected.predictor.groves


def test_batched_fits_share_passes_and_score_each_step_once(training, passes):
    boosters = [
        Boosting(n_trees, depth, 0.1) for n_trees in (20, 50) for depth in (2, 3)
    ]
    models = [
        FitSpec(f"trial_{i}", booster, INPUT_COLUMNS)
        for i, booster in enumerate(boosters)
    ]
    cv = CrossValidation(training.rows)
    sort_keys = ["model", "row_id"]
    margin_scores = (
        cv.held_out_scores(models).toPandas().sort_values(sort_keys, ignore_index=True)
    )
    steps = [step_key for finished, _ in passes for step_key in finished]
    assert len(passes) == 5 + 3 and len(set(steps)) == len(steps) == 5 * 2 * (2 + 5)
    tree_scores = (
        cv.scores(cv.cross_fit(models))
        .toPandas()
        .sort_values(sort_keys, ignore_index=True)
    )
    pd.testing.assert_frame_equal(
        margin_scores, tree_scores, check_dtype=False, atol=1e-6
    )


def test_forest_trains_in_bounded_batches_and_respects_max_leaves(
    training, passes, monkeypatch
):
    monkeypatch.setattr("foldwise.learning.trees.MAX_GROWING_LEAVES", 250)
    ((_, forest),) = train_all(
        training, [FitSpec("x", Forest(60, 5, 1, max_leaves=10), INPUT_COLUMNS)]
    )
    assert forest.n_trees == 60 and 3 < forest.n_leaves().max() <= 10
    assert max(len(growing) for _, growing in passes) <= 2


def test_model_that_may_exceed_broadcast_limit_is_rejected_before_training(
    training, passes, monkeypatch
):
    monkeypatch.setattr("foldwise.learning.trees.MAX_LEAVES", 10)
    with pytest.raises(ValueError, match="too large to broadcast"):
        train_all(training, [FitSpec("x", Forest(5, 3), INPUT_COLUMNS)])
    assert passes == []


def test_bins_are_equal_frequency_with_separate_missing_value_bin():
    values = np.r_[np.nan, np.arange(700.0)]
    (bins,) = to_bins(values[None], [bin_edges(values, 8)])
    assert (
        np.bincount(bins).tolist() == [1, *[100] * 7]
        and bin_edges(values[:1], 8).size == 0
    )


@pytest.mark.parametrize("part_rows", [700, 3000])
def test_votes_aggregated_across_shards_match_full_forest_scores(
    training, monkeypatch, part_rows
):
    monkeypatch.setattr("foldwise.learning.growth.MOST_PART_ROWS", part_rows)
    forest = FitSpec("forest", Forest(60, 4), INPUT_COLUMNS[1:])
    cv = CrossValidation(training.rows)
    # Fold 5 is empty, so one fit has no rows to score.
    fits = [replace(forest, fold=fold, fill=(0.0, fold / 4, 0.0)) for fold in (0, 3, 5)]
    fits.append(FitSpec("boosted", Boosting(4, 2, 0.5), INPUT_COLUMNS, fold=0))
    sharded_scores, expected = (
        scores_df.toPandas().sort_values(["model", "row_id"], ignore_index=True)
        for scores_df in (cv.scores_of_fits(fits), cv.scores(train_all(training, fits)))
    )
    assert len(expected) == 3 * 600
    pd.testing.assert_frame_equal(
        sharded_scores, expected.astype({"label": "int32", "fold": "int32"}), atol=1e-6
    )


def test_boosting_keeps_one_checkpoint_between_passes_and_cleans_up(
    spark, training, monkeypatch
):
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    run_pass = TreeTrainer._pass
    counts = []
    existing_checkpoints = set(checkpoint_dir.iterdir())

    def spy_on_pass(trainer: TreeTrainer, *groups: dict) -> dict:
        counts.append(len(set(checkpoint_dir.iterdir()) - existing_checkpoints))
        return run_pass(trainer, *groups)

    monkeypatch.setattr(TreeTrainer, "_pass", spy_on_pass)
    train_all(training, [FitSpec("x", Boosting(8, 2, 0.5), INPUT_COLUMNS)])
    assert counts == [1] * 6 and set(checkpoint_dir.iterdir()) <= existing_checkpoints
    assert training.rows.count() == 3000


def test_deep_trees_are_unchanged_by_partitioning_and_separate_broadcasts(
    training, monkeypatch
):
    fits = [FitSpec("forest", Forest(3, 10, 1, subsample=0.3), INPUT_COLUMNS)]
    ((_, expected),) = train_all(training, fits)
    monkeypatch.setattr("foldwise.learning.growth.MOST_PART_ROWS", 1000)
    monkeypatch.setattr("foldwise.learning.growth.MOST_INLINE_BYTES", 0)
    assert (
        train_all(training, fits)[0].predictor.groves == expected.groves
        and len(expected.groves[0].levels) == 10
    )


def test_folds_share_one_copy_of_training_data_and_produce_identical_trees(
    training, monkeypatch
):
    exprs = {f"x_{i}": f"a + {i} * b + c" for i in range(30)}
    rows = training.deriving(exprs)
    fits = FitSpec("x", Boosting(2, 2, 0.5, max_bins=8), tuple(exprs)).per_fold()

    def train_with_cores(n_cores: int) -> tuple[int, list]:
        monkeypatch.setattr("foldwise.learning.growth.core_count", lambda _: n_cores)
        trainer = TreeTrainer(rows, fits)
        return trainer._blocks.selectExpr("sum(length(vector))").first()[0], list(
            trainer.groves()
        )

    (shared_bytes, shared_trees), (replicated_bytes, replicated_trees) = (
        train_with_cores(1),
        train_with_cores(5),
    )
    assert shared_trees == replicated_trees and shared_bytes < 0.4 * replicated_bytes


def test_fine_bin_lookups_match_direct_binning_for_each_view():
    values = np.r_[np.nan, -np.inf, np.inf, np.random.default_rng(0).normal(size=3000)]
    fits = [FitSpec("x", None, ("a",), fill=(fill,)) for fill in (None, 0.25, 9.0)]
    views = [
        TrainingView(fit, [i], [bin_edges(values[i::3], 200)], 0, 0)
        for i, fit in enumerate(fits)
    ]
    fine_bins, block = FineBins(views), {"a": values}
    for view in views:
        ((name, lookup),) = fine_bins.lookups(view)
        (expected,) = to_bins(
            view.fit.matrix(block, np.ones(len(values), bool)), view.edges
        )
        np.testing.assert_array_equal(lookup[fine_bins.of(block)[name]], expected)


def test_materialised_training_rows_leave_no_shuffle_files(spark):
    local_dirs = list(
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().getLocalDiskDirs()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*")
        }

    existing_files = list_shuffle_files()
    training_rows = TrainingRows(
        spark.range(1000).toDF("row_id").repartition(3, "row_id")
    )
    assert list_shuffle_files() <= existing_files and training_rows.n_rows == 1000


@pytest.mark.parametrize(
    ("n_fits", "partition_bytes", "n_partitions"),
    [(1, 2**27, 12), (5, 2**27, 4), (5, 8_400, 20)],
)
def test_spark_boosters_share_cores_and_each_read_full_training_split(
    training, monkeypatch, n_fits, partition_bytes, n_partitions
):
    monkeypatch.setattr("foldwise.learning.rows.core_count", lambda _: 12)
    monkeypatch.setattr("foldwise.learning.rows.LEAST_PARTITION_ROWS", 100)
    monkeypatch.setattr("foldwise.learning.rows.PARTITION_BYTES", partition_bytes)
    monkeypatch.setattr(
        GradientBoosted,
        "fit",
        lambda _, df, inputs: (df.rdd.getNumPartitions(), df.count()),
    )
    trained = train_all(
        training.deriving({}),
        FitSpec("x", GradientBoosted(), INPUT_COLUMNS).per_fold()[:n_fits],
    )
    assert [input_stats for _, input_stats in trained] == [
        (n_partitions, 2400)
    ] * n_fits

"""Decision threshold tuning for positive-class F1, with evaluation on held-out folds.

Input rows have a ``score`` and a ``label``; a row is predicted positive when its score is at least the
threshold. Rows are binned once on a threshold grid. The curves for all folds are then derived from
those few hundred bin counts per model.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from foldwise.functions.sql import (
    with_derived_columns,
    to_aliased_columns,
    number,
    over,
    quoted,
)
from foldwise.functions.statistics import (
    array_mean,
    array_std,
    f1_score,
    ratio,
    rounded_desc_order,
)
from foldwise.operators.folds import N_FOLDS, N_REPEATS, SEED, assign_folds
from foldwise.operators.ordering import running_counts
from foldwise.runtime import core_count, reliable_checkpoint


class ThresholdGrid(NamedTuple):
    """The thresholds ``k / steps`` for ``k`` from ``first`` to ``last``."""

    first: int
    last: int
    steps: int

    def step_reached(self, score: str) -> str:
        """Return SQL for the largest ``k`` with ``score >= k / steps``. Multiplying alone can round across a threshold."""
        nearest = f"int(rint({score} * {self.steps}))"
        return f"({nearest} - int({score} < {nearest} / {self.steps}))"


FINE_GRID = ThresholdGrid(4, 189, 200)
BLEND_GRID = ThresholdGrid(10, 189, 200)
COARSE_GRID = ThresholdGrid(5, 94, 100)
DEFAULT_THRESHOLD = 0.5

_METRIC_EXPRS = {
    "pos_precision": ratio("tp", "tp + fp"),
    "pos_recall": ratio("tp", "n_positive"),
    "f1": f1_score("tp", "fp", "n_positive"),
}


def unpivot_model_scores(
    df: DataFrame, models: Sequence[str], id_columns: Sequence[str] = ("label",)
) -> DataFrame:
    """Unpivot the per-model score columns into ``model`` and ``score`` rows."""
    return df.unpivot(list(id_columns), list(models), "model", "score")


def _with_classification_metrics(counts: DataFrame) -> DataFrame:
    return with_derived_columns(
        counts, fn="n_positive - tp", tn="n_rows - n_positive - fp", **_METRIC_EXPRS
    )


def confusion_metrics(
    scores: DataFrame, keys: Sequence[str], threshold: str = number(DEFAULT_THRESHOLD)
) -> DataFrame:
    """Compute each group's confusion matrix, precision, recall and F1 at ``threshold``, a SQL expression."""
    counts = scores.groupBy(*keys).agg(
        *to_aliased_columns(
            n_rows="count(*)",
            n_positive="count_if(label = 1)",
            tp=f"count_if(score >= {threshold} AND label = 1)",
            fp=f"count_if(score >= {threshold} AND label = 0)",
        )
    )
    return _with_classification_metrics(counts)


def _grid_counts(
    scores: DataFrame, keys: Sequence[str], grid: ThresholdGrid, fold: str, n_folds: int
) -> DataFrame:
    """Compute ``tp``, ``fp`` and the totals for every group, fold and grid step, including empty bins."""
    step = (
        f"least(greatest({grid.step_reached('score')}, {grid.first - 1}), {grid.last})"
    )
    sparse_counts = (
        scores.where("score IS NOT NULL")
        .groupBy(*keys, *to_aliased_columns(slot=f"{fold} * {grid.steps} + {step}"))
        .agg(
            *to_aliased_columns(
                counts="struct(count(*) AS size, count_if(label = 1) AS positives)"
            )
        )
    )
    dense_counts = (
        sparse_counts.repartition(core_count(scores.sparkSession), *keys)
        .groupBy(*keys)
        .agg(
            *to_aliased_columns(
                slots="map_from_entries(collect_list(struct(slot, counts)))"
            )
        )
        .selectExpr("*", f"explode(sequence(0, {n_folds - 1})) AS fold")
        .selectExpr("*", f"explode(sequence({grid.first - 1}, {grid.last})) AS grid_no")
        .selectExpr(
            *keys,
            "fold",
            "grid_no",
            f"try_element_at(slots, fold * {grid.steps} + grid_no) AS counts",
        )
    )
    size = "coalesce(counts.size, 0)"
    positives = "coalesce(counts.positives, 0)"
    cumulative_window = over([*keys, "fold"], "grid_no DESC")
    fold_window = over([*keys, "fold"])
    cumulative_counts = with_derived_columns(
        dense_counts,
        threshold=f"grid_no / {grid.steps}",
        n_rows=f"sum({size}) {fold_window}",
        n_positive=f"sum({positives}) {fold_window}",
        tp=f"sum({positives}) {cumulative_window}",
        fp=f"sum({size} - {positives}) {cumulative_window}",
    )
    return cumulative_counts.where(f"grid_no >= {grid.first}").drop("counts")


def threshold_sort_key(f1: str) -> str:
    """Return a sort key maximised by the lowest threshold with the highest F1, or by the default if every F1 is 0."""
    return f"struct({f1}, {f1} = 0 AND threshold = {number(DEFAULT_THRESHOLD)}, -threshold)"


def threshold_curves(
    scores: DataFrame, keys: Sequence[str], grid: ThresholdGrid = FINE_GRID
) -> DataFrame:
    """Compute each group's confusion matrix, precision, recall and F1 at every threshold, with an ``is_best`` flag."""
    curves = _with_classification_metrics(
        _grid_counts(scores, keys, grid, fold="0", n_folds=1).drop("fold")
    )
    return with_derived_columns(
        curves,
        is_best=f"grid_no = max_by(grid_no, {threshold_sort_key('f1')}) {over(keys)}",
    )


def best_thresholds(
    scores: DataFrame, keys: Sequence[str], grid: ThresholdGrid = FINE_GRID
) -> DataFrame:
    """Return each group's best ``threshold`` and its ``f1``, with ``n_rows`` and ``n_positive``."""
    best = threshold_curves(scores, keys, grid).where("is_best")
    return best.select(*keys, "n_rows", "n_positive", "threshold", "f1")


def fit_threshold(scores: DataFrame, grid: ThresholdGrid = FINE_GRID) -> float:
    """Return the global threshold that maximises F1, or the default if there are no scores."""
    best = best_thresholds(
        with_derived_columns(scores, model="'all'"), ["model"], grid
    ).collect()
    return best[0].threshold if best else DEFAULT_THRESHOLD


def fold_curves(
    scores: DataFrame, keys: Sequence[str], grid: ThresholdGrid = FINE_GRID
) -> DataFrame:
    """Compute the curve per ``repeat_no`` and ``fold``, with the repeat's other folds pooled in ``rest_*`` columns."""
    repeat_keys = [*keys, "repeat_no"]
    counts = _grid_counts(scores, repeat_keys, grid, fold="fold", n_folds=N_FOLDS)
    all_folds_window = over([*repeat_keys, "grid_no"])
    other_fold_exprs = {
        f"rest_{name}": f"sum({name}) {all_folds_window} - {name}"
        for name in ("n_rows", "n_positive", "tp", "fp")
    }
    return with_derived_columns(
        with_derived_columns(counts, **other_fold_exprs),
        f1=_METRIC_EXPRS["f1"],
        rest_f1=f1_score("rest_tp", "rest_fp", "rest_n_positive"),
    )


def fold_f1(
    scores: DataFrame, keys: Sequence[str], grid: ThresholdGrid = FINE_GRID
) -> DataFrame:
    """Compute each fold's ``f1`` (threshold tuned on the other folds) and ``optimistic_f1`` (tuned in-sample)."""
    out_of_fold_key = threshold_sort_key("rest_f1")
    in_sample_key = threshold_sort_key("f1")
    return (
        fold_curves(scores, keys, grid)
        .groupBy(*keys, "repeat_no", "fold")
        .agg(
            *to_aliased_columns(
                n_rows="max(n_rows)",
                threshold=f"max_by(threshold, {out_of_fold_key})",
                f1=f"max_by(f1, {out_of_fold_key})",
                optimistic_threshold=f"max_by(threshold, {in_sample_key})",
                optimistic_f1="max(f1)",
            )
        )
    )


def repeated_fold_f1(
    df: DataFrame, models: Sequence[str], seed: int = SEED, n_repeats: int = N_REPEATS
) -> DataFrame:
    """Compute ``fold_f1`` for each model's score column, using the same repeated folds for all models.

    Rows are shuffled once per repeat, so scores are first converted to grid steps, which compress far better.
    """
    step_columns = to_aliased_columns(
        **{model: FINE_GRID.step_reached(quoted(model)) for model in models}
    )
    with_folds = assign_folds(
        df.select("row_id", "label", *step_columns), n_repeats, seed
    )
    model_steps = unpivot_model_scores(
        with_folds, models, ["label", "repeat_no", "fold"]
    )
    return fold_f1(
        with_derived_columns(model_steps, score=f"score / {FINE_GRID.steps}"), ["model"]
    )


def collect_fold_metrics(
    fold_metrics: DataFrame, keys: Sequence[str], metric: str = "f1"
) -> DataFrame:
    """Collect each group's ``metric`` into ``fold_f1``, ordered by repeat and fold, with ``f1_mean`` and ``f1_std``."""
    sorted_array_expr = (
        f"sort_array(collect_list(struct(repeat_no, fold, {metric} AS f1))).f1"
    )
    metric_arrays = fold_metrics.groupBy(*keys).agg(
        *to_aliased_columns(fold_f1=sorted_array_expr)
    )
    return with_derived_columns(
        metric_arrays,
        f1_mean=array_mean("fold_f1"),
        f1_std=array_std("fold_f1", ddof=0),
    )


def summarise_folds(fold_metrics: DataFrame) -> DataFrame:
    """Compute each model's F1 mean, standard deviation and ``optimism``, and flag the highest mean as ``is_best``."""
    aggregations = to_aliased_columns(
        f1_mean="avg(f1)", f1_std="stddev_pop(f1)", optimism="avg(optimistic_f1 - f1)"
    )
    rank_expr = f"row_number() {over((), rounded_desc_order('f1_mean', ties='model'))}"
    return with_derived_columns(
        fold_metrics.groupBy("model").agg(*aggregations), is_best=f"{rank_expr} = 1"
    )


def precision_recall_points(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute precision and recall at every distinct score of each group."""
    label_counts = reliable_checkpoint(
        scores.groupBy(*keys, "score").agg(
            *to_aliased_columns(ones="sum(label)", zeros="sum(1 - label)")
        )
    )
    cumulative_counts = running_counts(
        label_counts, ["score"], keys, ["ones", "zeros"], pos="ones", neg="zeros"
    )
    points = cumulative_counts.selectExpr(
        *keys,
        "value AS threshold",
        "pos_total - pos_below AS tp",
        "neg_total - neg_below AS fp",
        "pos_total AS n_positive",
    )
    return with_derived_columns(points, **_METRIC_EXPRS).drop("n_positive", "f1")

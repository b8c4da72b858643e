"""Stacked ensembles and gate decisions match an in-memory reference implementation."""

import numpy as np
import pandas as pd
import pytest

from foldwise.plans import stacking
from foldwise.sources.schemas import ALL_MODELS, BASE_MODELS
from tests.support import (
    read_consistent_oof_cache,
    best_f1,
    reference_oof_scores,
    read_prediction_lines,
    reference_fold_f1,
    reference_folds,
    load,
    reference_logistic_scores,
    read_output_table,
)


@pytest.fixture(scope="module")
def cache(sample_dir) -> pd.DataFrame:
    return read_consistent_oof_cache(sample_dir)


@pytest.fixture(scope="module")
def baseline_f1(cache) -> np.ndarray:
    return reference_fold_f1(
        cache, reference_oof_scores(cache, ALL_MODELS, standardise=True)
    )


def offered(data_dir, cache: pd.DataFrame, run_id: str) -> np.ndarray:
    candidates = load(data_dir, "candidate_oof")
    return np.stack(
        candidates[candidates.run_id == run_id].set_index("row_id").scores[cache.row_id]
    )


def assert_gate_decision(
    row, cache, baseline_f1, inputs: np.ndarray, c=1.0, check_leakage=False
) -> None:
    stack = pd.DataFrame(inputs).assign(row_id=cache.row_id, label=cache.label)
    f1 = reference_fold_f1(
        cache,
        reference_oof_scores(stack, range(inputs.shape[1]), c=c, standardise=True),
    )
    deltas = pd.Series(f1 - baseline_f1)
    dev_metrics = (
        baseline_f1[:5].mean(),
        f1[:5].mean(),
        deltas[:5].mean(),
        deltas[:5].sem(),
    )
    assert (
        row.baseline_mean,
        row.candidate_mean,
        row.dev_delta,
        row.dev_se,
    ) == pytest.approx(dev_metrics)

    is_diverse = False
    if inputs.shape[1] > 6:
        assert row.corr_max == pytest.approx(np.corrcoef(inputs.T)[6, :6].max())
        is_diverse = row.corr_max < 0.8
    if check_leakage and (row.candidate_mean > 0.76 or row.dev_delta > 0.04):
        expected = (None, None, None, "SAFETY_BLOCKED")
    elif row.dev_delta <= 0 or row.dev_delta <= row.dev_se and not is_diverse:
        expected = (None, None, None, "REJECT")
    else:
        n_degraded_folds = (deltas < -0.04).sum()
        is_accepted = deltas.mean() > 2 * deltas.sem() and n_degraded_folds <= 5
        expected = (
            deltas.mean(),
            deltas.sem(),
            n_degraded_folds,
            "KEEP" if is_accepted else "REJECT",
        )
    assert (row.conf_delta, row.conf_se, row.collapses, row.decision) == pytest.approx(
        expected
    )


def test_stack_oof_handles_constant_model_and_stale_rows(spark, awkward_dir):
    cache = read_consistent_oof_cache(awkward_dir)
    stacked = stacking.stack_oof(spark, awkward_dir).toPandas().sort_values("row_id")
    np.testing.assert_array_equal(stacked.fold, reference_folds(cache))
    np.testing.assert_allclose(
        stacked.score,
        reference_oof_scores(cache, ALL_MODELS, standardise=True),
        atol=1e-8,
    )


def test_reproduce_stack_matches_reference(spark, sample_dir):
    cache = load(sample_dir, "base_oof").rename(columns={"y": "label"})
    cache = cache.assign(
        blend=cache[list(BASE_MODELS)].mean(axis=1),
        stack=reference_oof_scores(cache, BASE_MODELS),
    )
    rows_by_model = {
        row.model: row for row in stacking.reproduce_stack(spark, sample_dir).collect()
    }
    assert rows_by_model.keys() == {*BASE_MODELS, "blend", "stack"}
    for model, row in rows_by_model.items():
        assert (row.n_rows, row.threshold, row.f1) == pytest.approx(
            (len(cache), *best_f1(cache.label, cache[model]))
        )
    assert [model for model, row in rows_by_model.items() if row.chosen] == [
        "stack" if rows_by_model["stack"].f1 >= rows_by_model["blend"].f1 else "blend"
    ]


@pytest.mark.parametrize(
    "job", [stacking.reproduce_stack, stacking.finalize_from_cache]
)
def test_missing_cache_raises_file_not_found(spark, tmp_path, job):
    with pytest.raises(FileNotFoundError, match="base_oof is absent"):
        job(spark, tmp_path)


def test_sixth_learner_comparison_matches_reference(spark, sample_dir, cache, out):
    folds = (
        stacking.sixth_learner_comparison(spark, sample_dir, out)
        .toPandas()
        .sort_values(["repeat_no", "fold"])
    )
    np.testing.assert_allclose(
        folds.f1_five,
        reference_fold_f1(cache, reference_oof_scores(cache, BASE_MODELS)),
    )
    np.testing.assert_allclose(
        folds.f1_six, reference_fold_f1(cache, reference_oof_scores(cache, ALL_MODELS))
    )
    np.testing.assert_allclose(folds.delta_se, folds.delta.sem())
    assert set(folds.helps) == {folds.delta.mean() > 2 * folds.delta.sem()}
    all_ids = {
        *load(sample_dir, "base_oof").row_id,
        *load(sample_dir, "extra_oof").row_id,
    }
    assert set(
        read_output_table(spark, out, "misaligned_rows").row_id
    ) == all_ids - set(cache.row_id)
    assert len(read_output_table(spark, out, "best_f1")) == 10


def test_final_predictions_have_one_line_per_exam_row(spark, awkward_dir, out):
    train = read_consistent_oof_cache(awkward_dir).merge(
        load(awkward_dir, "train_rows")[["row_id", "label"]]
    )
    exam = load(awkward_dir, "exam_rows").merge(
        load(awkward_dir, "exam_scores").drop_duplicates(), how="left"
    )
    expected = reference_logistic_scores(
        train[list(ALL_MODELS)], train.label, exam[list(ALL_MODELS)]
    )
    threshold, _ = best_f1(train.label, reference_oof_scores(train, ALL_MODELS))

    predictions = (
        stacking.finalize_from_cache(spark, awkward_dir, out)
        .toPandas()
        .sort_values("row_id")
    )
    np.testing.assert_allclose(predictions.score, expected, atol=1e-8)
    assert set(predictions.threshold) == {threshold}
    assert read_prediction_lines(out) == [
        "NaN" if np.isnan(score) else str(int(score >= threshold)) for score in expected
    ]
    assert set(read_output_table(spark, out, "incomplete_rows").row_id) == set(
        exam.row_id[np.isnan(expected)]
    )

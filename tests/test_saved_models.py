"""Models trained on arbitrary tables are saved and reproduce their predictions in later sessions without refitting."""

import json
import shutil
import subprocess
import sys
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from foldwise.learning import settings
from foldwise.learning.logistic import Logistic
from foldwise.learning.trees import Boosting
from foldwise.plans import any_table, refitting
from tests.support import (
    best_f1,
    reference_oof_scores,
    read_prediction_lines,
    reference_folds,
    load,
    reference_logistic_scores,
    read_output_table,
)

FAST_BOOSTER = Boosting(40, 3, 0.1)


def sort_by_row_id(df) -> pd.DataFrame:
    return (df if isinstance(df, pd.DataFrame) else df.toPandas()).sort_values(
        "row_id", ignore_index=True
    )


@pytest.fixture
def patients(tmp_path) -> pd.DataFrame:
    """Made-up rows with awkward column names and no ids, as ``train_rows.csv`` and, in part, ``exam_rows.csv``."""
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(
        rng.normal(size=(600, 5)),
        columns=["blood.pressure", "it's `odd`", "label", "score", "x0"],
    )
    pdf["ill"] = (pdf.score + pdf.label + rng.normal(size=600) > 1.5).astype(int)
    pdf = pdf.assign(
        score=100 + 50 * pdf.score, label=pdf.label**5, position=np.nan, note="text"
    )
    pdf.loc[rng.random(600) < 0.05 + 0.5 * pdf.ill, "blood.pressure"] = np.nan
    pdf.to_csv(tmp_path / "train_rows.csv", index=False)
    pdf.drop(columns="ill").head(50).to_csv(
        tmp_path / "exam_rows.csv", index=False, na_rep="NaN"
    )
    return pdf.assign(row_id=range(600))


def test_csv_with_custom_schema_trains_and_predicts_end_to_end(
    spark, patients, tmp_path, out
):
    results = any_table.train_any_table(
        spark, tmp_path, out, "train_rows", "ill", learner=Logistic()
    ).toPandas()
    train, exam = (
        sort_by_row_id(results[results.split == split]) for split in ("train", "exam")
    )
    inputs = patients.drop(columns=["ill", "note", "row_id"])
    inputs = inputs.assign(label=np.sign(inputs.label) * np.log1p(inputs.label.abs()))
    inputs = (
        inputs.assign(gap=inputs["blood.pressure"].isna() * 1.0)
        .fillna(inputs.quantile())
        .fillna(0)
        .to_numpy()
    )
    q1, median, q3 = np.quantile(inputs, [0.25, 0.5, 0.75], axis=0)
    scaled = pd.DataFrame((inputs - median) / np.where(q3 > q1, q3 - q1, 1))
    expected = reference_oof_scores(
        scaled.assign(label=patients.ill, row_id=patients.row_id), range(7)
    )
    np.testing.assert_allclose(train.score, expected, atol=1e-8)
    np.testing.assert_allclose(
        exam.score,
        reference_logistic_scores(scaled, patients.ill, scaled[:50]),
        atol=1e-8,
    )
    assert set(results.n_inputs) == {7} and set(results.threshold) == {
        best_f1(train.label, train.score)[0]
    }
    assert read_prediction_lines(f"{out}/train_rows") == list(map(str, exam.prediction))

    rescored = sort_by_row_id(
        refitting.score_saved_model(
            spark, tmp_path, f"{out}/train_rows/model", f"{out}/later"
        )
    )
    pd.testing.assert_frame_equal(rescored, exam[rescored.columns])
    assert "blood.pressure_missing" in set(
        read_output_table(spark, f"{out}/later", "prediction_rates").segment
    )


def test_explicit_features_are_used_and_exam_data_does_not_leak(
    spark, patients, tmp_path
):
    def run_training() -> pd.DataFrame:
        options = {
            "table": "train_rows",
            "label": "ill",
            "features": ["score", "x0"],
            "learner": FAST_BOOSTER,
        }
        return sort_by_row_id(
            any_table.train_any_table(spark, tmp_path, **options).where(
                "split = 'train'"
            )
        )

    baseline = run_training()
    patients[["score", "x0"]].pow(9).to_csv(tmp_path / "exam_rows.csv", index=False)
    pd.testing.assert_frame_equal(baseline, run_training())
    assert set(baseline.n_inputs) == {2}


@pytest.mark.parametrize(
    "change, features, message",
    [
        ({"ill": 0}, None, "both classes"),
        ({"ill": 2}, None, "other labels"),
        ({}, [], "no features"),
        ({}, ["note"], "note"),
    ],
)
def test_invalid_labels_or_features_are_rejected(
    spark, patients, tmp_path, change, features, message
):
    patients.assign(**change).to_parquet(tmp_path / "patients.parquet")
    with pytest.raises(ValueError, match=message):
        any_table.train_any_table(
            spark, tmp_path, table="patients", label="ill", features=features
        )


def test_trains_on_default_sources(spark, sample_dir):
    results = any_table.train_any_table(
        spark, sample_dir, learner=FAST_BOOSTER
    ).toPandas()
    assert (
        dict(zip(results.source_name, results.n_inputs)) == {"rows": 18, "scores": 5}
        and results.score.between(0, 1).all()
    )
    assert not results.duplicated(["source_name", "split", "row_id"]).any()
    for _, train in results[results.split == "train"].groupby("source_name"):
        np.testing.assert_array_equal(train.fold, reference_folds(train))
        assert 0.5 < best_f1(train.label, train.score)[1] < 0.85

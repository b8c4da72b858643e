"""Test profile reports and feature dictionaries on tables with arbitrary feature counts and column names."""

import numpy as np
import pandas as pd
import pytest

from foldwise.plans import profiling
from tests.support import read_output_table


@pytest.fixture
def patients(tmp_path) -> pd.DataFrame:
    """Write synthetic ``patients`` (labelled) and ``visitors`` (unlabelled) tables and return the 20 features."""
    rng = np.random.default_rng(0)
    names = [
        "blood.pressure",
        "it's `odd`",
        "value",
        "split",
        "label",
        *(f"lab {i}" for i in range(15)),
    ]
    pdf = pd.DataFrame(rng.normal(size=(600, 20)), columns=names).assign(
        ill=rng.integers(0, 2, 600), note="text"
    )
    pdf["value"] = 50 * pdf["split"]
    pdf["label"] **= 5
    pdf.loc[(pdf.ill == 1) & (pdf.index < 200), "blood.pressure"] = np.nan
    pdf.to_parquet(tmp_path / "patients.parquet")
    pdf.drop(columns="ill").assign(seen="today").head(50).to_csv(
        tmp_path / "visitors.csv", index=False
    )
    return pdf[names]


def test_profile_covers_all_discovered_features(spark, patients, tmp_path, out):
    report = profiling.profile_report(
        spark, tmp_path, out, "patients", "ill", "visitors"
    ).toPandas()
    stats = report.set_index("feature").loc[
        patients.columns, ["mean", "median", "n_present"]
    ]
    np.testing.assert_allclose(stats.T, patients.agg(["mean", "median", "count"]))
    assert read_output_table(spark, out, "correlated_pairs")[
        ["feature_a", "feature_b"]
    ].values.tolist() == [["split", "value"]]
    assert len(report) == 20


def test_feature_dictionary_reports_roles_missing_values_and_treatments(
    spark, patients, tmp_path, out
):
    pdf = profiling.feature_dictionary(
        spark, tmp_path, out, "patients", "ill", "visitors"
    ).toPandas()
    by_name = pdf.set_index("column_name")
    non_features = by_name.drop(patients.columns)
    features = by_name.loc[patients.columns]
    assert non_features.column_role.to_dict() == {
        "ill": "label",
        "note": "unusable",
        "seen": "exam_only",
    }
    assert non_features.iloc[:, 2:].isna().all(axis=None) and list(
        features.exam_missing
    ) == list(patients[:50].isna().sum())
    assert features.treatment[features.treatment != "keep"].to_dict() == {
        "value": "scale",
        "label": "signed_log",
    }
    (lists,) = read_output_table(spark, out, "feature_lists").itertuples()
    assert list(lists.features) == sorted(patients.columns) and list(
        lists.gap_columns
    ) == ["blood.pressure"]


def test_feature_dictionary_uses_default_sources(spark, sample_dir):
    pdf = profiling.feature_dictionary(spark, sample_dir).toPandas()
    assert pdf.query(
        "column_role == 'feature'"
    ).source_name.value_counts().to_dict() == {"rows": 16, "scores": 5}
    assert set(pdf.column_name[pdf.column_role == "exam_only"]) == {
        "received_at",
        "scored_at",
        "tab",
    }
    assert set(pdf.column_name[pdf.is_gap_column.eq(True)]) == {"f11", "f15"}


def test_training_csv_supports_arbitrary_columns(spark, tmp_path):
    (tmp_path / "train_rows.csv").write_text("a,b,label\n1,,0\n3,NaN,1\n")
    (tmp_path / "exam_rows.csv").write_text("b,a\n0.5,\n")
    roles_df = profiling.feature_dictionary(spark, tmp_path, table="train_rows").select(
        "column_name", "column_role"
    )
    assert dict(roles_df.collect()) == {
        "a": "feature",
        "b": "feature",
        "label": "label",
    }
    assert dict(
        profiling.profile_report(spark, tmp_path).select("feature", "mean").collect()
    ) == {"a": 2, "b": None}

"""Check job output on small inputs against hand-calculated results."""

import json
from datetime import datetime
from math import e, sqrt

import pytest

from foldwise.catalog import discover_jobs
from foldwise.functions.features import FEATURES
from tests.support import load, write_table

# The exam row has f12 = -2, f13 = 3, f08 = 5, f09 = 1 - e and f11 missing. In training, f12 is 0, 1, 2 and 5.
EXPECTED = {
    "feature_set_raw": {"f11": None, "f12": -2, "m11": 1, "m15": 0, "both_miss": 0},
    "feature_set_base": {"m11": 1, "f09_slog": -1, "f15_slog": 0},
    "feature_set_diagnostic": {
        "any_miss": 1,
        "miss_count": 1,
        "f12_sq": 4,
        "f12_abs": 2,
        "f12_x_miss": -2,
    },
    "feature_set_extended": {
        "f12_x_nomiss": 0,
        "f08_x_miss": 5,
        "f12_x_f08": -10,
        "f12_high": 0,
        "f11_val": None,
    },
    "feature_set_rich": {
        "f12_cube": -8,
        "f12_pos": 0,
        "f12_neg": 2,
        "f13_sign": 1,
        "f12_x_f13": -6,
        "f11_abs": None,
    },
    "feature_set_final": {"f11_val": -1, "f11_abs": 3, "f12_sq": 4},
    "scale_robust": {"f12": (-2 - 1.5) / (2.75 - 0.75), "f11": 0, "f08": 5},
    "scale_standard_poly": {
        "f12": (-2 - 2) / sqrt(3.5),
        "f12_sq": (4 - 7.5) / sqrt(104.25),
        "f08": 5,
    },
}


@pytest.mark.parametrize("job", EXPECTED)
def test_exam_row_features_match_expected_values(spark, tmp_path, job):
    zeros = dict.fromkeys(FEATURES, 0.0)
    train_values = enumerate([(0, -4), (1, -1), (2, 3), (5, None)])
    exam_record = zeros | {
        "row_id": 9,
        "f12": -2,
        "f13": 3,
        "f08": 5,
        "f09": 1 - e,
        "f11": float("nan"),
    }
    train_records = [
        zeros | {"row_id": i, "label": i % 2, "f12": f12, "f11": f11}
        for i, (f12, f11) in train_values
    ]
    write_table(tmp_path, "train_rows", train_records)
    write_table(tmp_path, "exam_rows", [exam_record])
    row = (
        discover_jobs()[job](spark, tmp_path)
        .where("row_id = 9")
        .select(*EXPECTED[job])
        .first()
    )
    assert row.asDict() == pytest.approx(EXPECTED[job])


def test_approximate_rank_scores_are_close_to_exact_ranks(spark, sample_dir):
    result_pdf = discover_jobs()["approx_rank_scores"](spark, sample_dir).toPandas()
    exact_ranks = (
        load(sample_dir, "base_oof")
        .set_index("row_id")
        .drop(columns="y")
        .rank(pct=True)
    )
    approx_ranks = result_pdf.pivot(
        index="row_id", columns="model", values=result_pdf.columns[-1]
    )
    assert (
        approx_ranks.shape == exact_ranks.shape
        and (approx_ranks - exact_ranks).abs().max(axis=None) <= 0.002
    )


def run_job_and_collect(
    spark, data_dir, job: str, *columns: str, where: str = "true", **tables: list[dict]
) -> list[tuple]:
    """Run a job on the given tables and return the selected columns as sorted rows, rounded to six decimals."""
    for name, records in tables.items():
        write_table(data_dir, name, records)
    rows = (
        discover_jobs()[job](spark, data_dir)
        .where(where)
        .select(*columns)
        .orderBy(*columns)
        .collect()
    )
    return [
        tuple(round(value, 6) if isinstance(value, float) else value for value in row)
        for row in rows
    ]


def make_indexed_records(
    key: str, constants: dict | None = None, **columns: list
) -> list[dict]:
    rows = enumerate(zip(*columns.values()))
    return [
        {key: i, **(constants or {}), **dict(zip(columns, values))}
        for i, values in rows
    ]


def make_dataset_records(dataset_id: str, **columns: list) -> list[dict]:
    return make_indexed_records("row_no", {"dataset_id": dataset_id}, **columns)


def test_run_gate_decisions_at_threshold_boundaries(spark, tmp_path):
    stable = [0.01, 0.012, 0.008, 0.011, 0.009]
    noisy = [0.03, -0.03, 0.03, -0.03, 0.005]
    runs = {
        "a_high_f1": ("SAFETY_BLOCKED", {"candidate_mean": 0.761}, None),
        "b_high_gain": ("SAFETY_BLOCKED", {"fold_deltas": [0.05] * 5}, [0.05] * 50),
        "c_f1_at_limit": ("FOLLOW-UP", {"candidate_mean": 0.76}, None),
        "d_no_gain": (
            "REJECT",
            {"fold_deltas": [0] * 5, "oof_corr_max": 0.1},
            [0] * 50,
        ),
        "e_noisy_alike": (
            "REJECT",
            {"fold_deltas": noisy, "oof_corr_max": 0.8},
            stable * 10,
        ),
        "f_noisy_diverse": (
            "KEEP",
            {"fold_deltas": noisy, "oof_corr_max": 0.79},
            stable * 10,
        ),
        "g_unconfirmed": ("REJECT", {}, noisy * 10),
        "h_five_collapses": ("KEEP", {}, [0.03] * 44 + [-0.04] + [-0.041] * 5),
        "i_six_collapses": ("REJECT", {}, [0.03] * 44 + [-0.041] * 6),
    }
    defaults = {"baseline_mean": 0.69, "candidate_mean": 0.7, "fold_deltas": stable}
    files = []
    for run_id, (_, dev_overrides, confirmation_deltas) in runs.items():
        metadata = {
            "workspace_id": 1,
            "run_id": run_id,
            "written_at": datetime(2025, 3, 1),
        }
        files.append(
            metadata
            | {
                "file_name": "dev_metrics.json",
                "file_text": json.dumps(defaults | dev_overrides),
            }
        )
        if confirmation_deltas:
            confirmation_metrics = defaults | {"fold_deltas": confirmation_deltas}
            files.append(
                metadata
                | {
                    "file_name": "conf_metrics.json",
                    "file_text": json.dumps(confirmation_metrics),
                }
            )
    actual = run_job_and_collect(
        spark,
        tmp_path,
        "run_gate_decisions",
        "run_id",
        "decision",
        "dev_se",
        run_files=files,
    )
    assert [row[:2] for row in actual] == [
        (run_id, run[0]) for run_id, run in runs.items()
    ]
    assert actual[0][2] == round(sqrt(10e-6 / 4 / 5), 6)


def test_value_equal_to_iqr_fence_is_not_an_outlier(spark, tmp_path):
    rows = make_dataset_records(
        "00000", f00=[-3, 2, 3, 4, 5, 6, 7, 8, 14, None], label=[0] * 8 + [1, 1]
    )
    columns = (
        "lower_fence",
        "upper_fence",
        "n_outliers",
        "outlier_pct",
        "enrichment",
        "enriched",
    )
    actual = run_job_and_collect(
        spark,
        tmp_path,
        "iqr_outliers",
        *columns,
        where="feature = 'f00'",
        family_rows=rows,
    )
    assert actual == [(-3, 13, 1, 10, 5, True)]


def test_class_mean_effect_requires_low_positive_class_variance_and_mean_shift(
    spark, tmp_path
):
    columns = {
        "f00": [0, 2, 4, 5, 7],
        "f01": [1, 1, 1, 2, 4],
        "f02": [0, 2, 4, 0, 10],
        "f03": [0, 2, 4, 1, 3],
    }
    rows = make_dataset_records("00000", label=[0, 0, 0, 1, 1], **columns)
    actual = run_job_and_collect(
        spark,
        tmp_path,
        "class_mean_effect",
        "feature",
        "mean_diff",
        "effect",
        family_rows=rows,
    )
    assert actual == [("f00", 4, 2), ("f01", 2, None)]


def test_row_independence_joins_datasets_on_row_number(spark, tmp_path):
    rows = make_dataset_records("00000", f12=[1, 2, 3, None, 9], label=[1, 0, 0, 0, 1])
    rows += make_dataset_records("00001", f12=[6, 4, 2, 5], label=[1, 1, 0, 0])
    columns = "n_shared", "label_agreement", "chance_agreement", "n_f12", "f12_r"
    assert run_job_and_collect(
        spark, tmp_path, "row_independence", *columns, family_rows=rows
    ) == [(4, 0.75, 0.5, 3, -1)]


def test_feature_ranking_skips_small_strata_unless_no_values_are_missing(
    spark, tmp_path
):
    nullable_cols = {
        "f11": [0, 0, 0, 0, None, 0, None],
        "f15": [0, 0, 0, 0, 0, None, None],
    }
    rows = make_indexed_records(
        "row_id",
        label=[0, 0, 1, 1, 1, 0, 1],
        f00=[1, 2, 3, 4, 0, 0, 0],
        f01=[5, 5, 0, 0, 0, 0, 0],
        **nullable_cols,
    )
    columns = "stratum", "rank_no", "positive_rate", "feature", "abs_r"
    assert run_job_and_collect(
        spark, tmp_path, "missing_strata_signal", *columns, train_rows=rows
    ) == [
        ("both", 0, 1, None, None),
        ("none", 1, 0.5, "f01", 1),
        ("none", 2, 0.5, "f00", round(2 / sqrt(5), 6)),
        ("one", 0, 0.5, None, None),
    ]


def test_cache_alignment_reports_each_mismatch_type(spark, tmp_path):
    tables = {
        "train_rows": make_indexed_records("row_id", label=[0, 1, 1, 0]),
        "base_oof": make_indexed_records("row_id", y=[0, 0, 1, 1, 1]),
        "extra_oof": make_indexed_records("row_id", y=[0, 1, 0]),
    }
    actual = run_job_and_collect(
        spark, tmp_path, "cache_alignment", "row_id", "problem", **tables
    )
    assert actual == [
        (1, "label_mismatch"),
        (2, "label_mismatch"),
        (3, "uncached"),
        (4, "orphan"),
    ]


def test_f1_delta_between_perfect_and_constant_models_is_one_third_in_every_fold(
    spark, tmp_path
):
    labels = [0, 1] * 5
    constant_oof = make_indexed_records(
        "row_id", dict.fromkeys(["xgb", "lgbm", "cat", "mlp", "rf"], 0.5), y=labels
    )
    tables = {
        "base_oof": constant_oof,
        "extra_oof": make_indexed_records("row_id", y=labels, tab=labels),
    }
    columns = ("baseline", "delta_mean", "delta_se", "collapses", "better")
    in_clause = "IN ('xgb', 'tab')"
    where = f"baseline {in_clause} AND candidate {in_clause}"
    actual = run_job_and_collect(
        spark, tmp_path, "paired_model_deltas", *columns, where=where, **tables
    )
    assert actual == [("tab", -0.333333, 0, 50, False), ("xgb", 0.333333, 0, 0, True)]

"""Tests for the side outputs of batch jobs and their behaviour on reruns."""

import json
from pathlib import Path

import pandas as pd
import pytest

from foldwise.__main__ import main
from foldwise.functions.features import FEATURES
from foldwise.plans import (
    caches,
    cards,
    evaluation,
    experiments,
    family,
    ingestion,
    profiling,
)
from foldwise.sources.store import VersionedTable
from tests.awkward_tables import FILES_BY_OUTCOME, at, make_metrics_json
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    read_prediction_lines,
    load,
    read_output_table,
    write_table,
)


def test_ingest_is_idempotent_and_quarantines_with_line_numbers(
    spark, awkward_dir, out
):
    first_df, second_df = (
        ingestion.ingest_dataset_files(spark, awkward_dir, out) for _ in range(2)
    )
    assert_same_rows(second_df, first_df)
    assert list(
        Path(out).glob("dataset_rows/*/family=plain/split=exam/dataset_id=00010")
    )
    reasons = (
        read_output_table(spark, out, "quarantine")
        .set_index(["file_path", "line_no"])
        .reason
    )
    assert reasons["a/rough_data_11000.csv"].sort_index().to_dict() == {
        **dict.fromkeys([*range(10, 18), 22], "feature is not a number"),
        **dict.fromkeys([18, 19], "label is not 0 or 1"),
        **dict.fromkeys([20, 21], "wrong number of cells"),
    }
    assert reasons["b/rough_exam_00001.csv", 1] == "empty file"
    assert (
        reasons["b/rough_exam_00010.csv", 1]
        == reasons["a/plain_data_00010.csv", 1]
        == "unexpected header"
    )


def test_profile_report_writes_all_tables(spark, awkward_dir, out):
    profiling.profile_report(spark, awkward_dir, out)
    train = load(awkward_dir, "train_rows")
    correlations = (
        read_output_table(spark, out, "label_correlations")
        .set_index("feature")
        .abs_spearman.sort_index()
    )
    pd.testing.assert_series_equal(
        correlations,
        train.corr("spearman").label[list(FEATURES)].abs(),
        check_names=False,
    )
    assert set(read_output_table(spark, out, "missing_label_tests").feature) == set(
        train.columns[train.isna().sum() > 10]
    )
    assert read_output_table(spark, out, "correlated_pairs")[
        ["feature_a", "feature_b"]
    ].values.tolist() == [["f00", "f01"]]
    assert [
        len(read_output_table(spark, out, name))
        for name in ("profile", "outliers", "mutual_information")
    ] == [16, 16, 15]


def test_profile_report_rejects_exam_schema_mismatch(spark, awkward_dir, tmp_path):
    load(awkward_dir, "exam_rows").drop(columns=["f03", "received_at"]).to_parquet(
        tmp_path / "exam_rows.parquet"
    )
    with pytest.raises(ValueError, match="f03"):
        profiling.profile_report(spark, [tmp_path, awkward_dir])


def test_family_report_tables_match_individual_job_results(spark, awkward_dir, out):
    family.compare_datasets(spark, awkward_dir, out)
    family.corruption_report(spark, awkward_dir, out)
    jobs_by_table = {
        "anomalies": "anomaly_lists",
        "baseline_changes": "baseline_delta",
        "state_matrix": "state_matrix",
        "heavy_tails": "heavy_tails",
        "bit_flip_changes": "bit_flip_changes",
        "histograms": "feature_histograms",
        "mutual_information": "binned_mutual_info",
    }
    for table, job in jobs_by_table.items():
        assert_same_rows(
            VersionedTable(spark, f"{out}/{table}").read(),
            run_reference_sql(job, awkward_dir),
        )
    assert (
        read_output_table(spark, out, "top_features")
        .groupby("dataset_id")
        .size()
        .eq(5)
        .all()
    )


def test_missing_anchor_or_baseline_yields_no_distances(spark, awkward_dir, out):
    comparison = family.compare_datasets(
        spark, awkward_dir, out, anchor="01010", baseline="01010"
    ).toPandas()
    assert (
        comparison.ks.isna().all()
        and not comparison.differs.any()
        and read_output_table(spark, out, "baseline_changes").empty
    )


def test_score_store_upsert_replaces_only_matching_source(
    spark, awkward_dir, out, tmp_path
):
    counts_before = (
        caches.score_store_upsert(spark, awkward_dir, out)
        .toPandas()
        .set_index(["source_name", "column_no"])
        .n_rows
    )
    write_table(
        tmp_path,
        "candidate_oof",
        [{"run_id": "two columns", "row_id": 1, "scores": [0.5]}],
    )
    counts_after = (
        caches.score_store_upsert(spark, [tmp_path, awkward_dir], out)
        .toPandas()
        .set_index(["source_name", "column_no"])
        .n_rows
    )
    assert counts_after.to_dict() == counts_before.drop(
        "two columns", level=0
    ).to_dict() | {("two columns", 0): 1}


def test_stratum_predictions_are_written_in_row_order(spark, awkward_dir, out):
    predictions = (
        evaluation.stratum_predictions(spark, awkward_dir, out)
        .toPandas()
        .sort_values("row_id")
    )
    assert read_prediction_lines(out) == list(map(str, predictions.prediction))
    assert sorted(read_output_table(spark, out, "unscored_rows").row_id) == [0, 1, 2]


def test_cards_upsert_is_idempotent(spark, awkward_dir, out):
    n_added = cards.cards_upsert(spark, awkward_dir, out).toPandas().added.sum()
    assert cards.cards_upsert(spark, awkward_dir, out).toPandas().added.sum() == 0
    notes = read_output_table(spark, out, "deck_notes")
    is_existing = notes.note_id.isin([3, 7, 9])
    assert notes.note_id.is_unique and sorted(notes.back[is_existing]) == [
        "first",
        "other deck",
        "second",
    ]
    assert [list(tags) for tags in notes.tags[~is_existing]] == [["imported"]] * n_added
    assert sorted(read_output_table(spark, out, "decks").deck) == [
        "A",
        "B",
        "Default",
        "Empty",
        "a",
    ]
    rejected = read_output_table(spark, out, "rejected_pushes")
    assert (
        len(rejected) == 15
        and set(rejected.deck) == {"Broken"}
        and rejected.reason.notna().all()
    )


def test_resumed_experiment_loop_matches_uninterrupted_run(spark, awkward_dir, out):
    expected = run_reference_sql("experiment_loop", awkward_dir)
    assert_same_rows(
        experiments.experiment_loop(spark, awkward_dir, out, dry_run=True), expected
    )
    assert not Path(out).exists()
    assert set(
        experiments.experiment_loop(spark, awkward_dir, out, max_steps=1)
        .toPandas()
        .step_no
    ) == {1}
    for max_steps in (3, 20, 20):
        resumed_df = experiments.experiment_loop(spark, awkward_dir, out, max_steps)
    assert_same_rows(resumed_df, expected)

    stop_reasons = (
        read_output_table(spark, out, "counters")
        .sort_values("workspace_id")
        .stop_reason
    )
    assert list(stop_reasons) == [
        None,
        "target",
        "leakage",
        "consecutive_errors",
        "no_progress",
        "max_experiments",
    ]
    assert set(read_output_table(spark, out, "review_notices").event) == {
        "new_best",
        "leakage_suspected",
        "consecutive_errors",
    }
    assert read_output_table(
        spark, out, "remaining_runs"
    ).workspace_id.value_counts().to_dict() == {1: 1, 2: 1, 3: 1, 4: 1, 5: 8}


def test_proposal_merge_is_idempotent(spark, awkward_dir, out):
    assert experiments.fresh_proposals(spark, awkward_dir, out).count() == 4
    assert experiments.fresh_proposals(spark, awkward_dir, out).count() == 0
    queue = (
        VersionedTable(spark, f"{out}/queues")
        .read()
        .where("workspace_id = 0")
        .select("queue_position", "item.id")
        .collect()
    )
    assert sorted(map(tuple, queue)) == list(
        enumerate(["queued", "queued", "later", "other", "new", "New"], 1)
    )


def test_leaderboard_merge_is_an_upsert(spark, awkward_dir, out, tmp_path):
    first_df, second_df = (
        experiments.leaderboard_merge(spark, awkward_dir, out) for _ in range(2)
    )
    assert_same_rows(second_df, first_df)
    better_run_files = FILES_BY_OUTCOME["K"] | {
        "conf_metrics.json": make_metrics_json([0.08, 0.09] * 25)
    }
    run = {"workspace_id": 0, "run_id": "20250320_000000_better", "written_at": at(9)}
    write_table(
        tmp_path,
        "run_files",
        [
            run | {"file_name": name, "file_text": text}
            for name, text in better_run_files.items()
        ],
    )
    third_df = experiments.leaderboard_merge(spark, tmp_path, out)
    assert third_df.count() == first_df.count() + 1
    assert [
        row.run_id for row in third_df.where("workspace_id = 0 AND is_best").collect()
    ] == [run["run_id"]]


def test_updated_leaderboard_line_replaces_stored_entry(spark, tmp_path, out):
    for hour, decision in enumerate(["FOLLOW-UP", "KEEP"]):
        line = f"| 20250301_000000_run | idea | +0.01 | 0.002 | +0.01 | 0.001 | {decision} |"
        leaderboard_file = {
            "workspace_id": 0,
            "file_name": "LEADERBOARD.md",
            "written_at": at(hour),
            "file_text": line,
        }
        write_table(tmp_path, "run_files", [leaderboard_file], part=f"part-{hour}")
        experiments.leaderboard_merge(spark, tmp_path, out)
        assert read_output_table(spark, out, "leaderboard")[
            ["decision", "is_best"]
        ].values.tolist() == [[decision, hour == 1]]


def test_proposals_exclude_entries_queued_manually_since_last_merge(
    spark, tmp_path, out
):
    def merge_proposals(
        step: str, queued_ids: list[str], proposed_ids: list[str]
    ) -> list[tuple]:
        content = json.dumps({"proposals": [{"id": name} for name in proposed_ids]})
        run_file = {
            "run_id": "20250301_0_run",
            "file_name": "proposals.json",
            "written_at": at(0),
            "file_text": content,
        }
        state = {"history": [], "queue": [{"id": name} for name in queued_ids]}
        for name, record in (("run_files", run_file), ("controller_states", state)):
            write_table(tmp_path / step, name, [record | {"workspace_id": 0}])
        new_proposals_df = experiments.fresh_proposals(spark, tmp_path / step, out)
        return new_proposals_df.select("queue_position", "proposal_id").collect()

    assert merge_proposals("first", ["q1"], ["p1"]) == [(2, "p1")]
    assert merge_proposals("second", ["p1", "hand"], ["p1", "hand", "p2"]) == [
        (4, "p2")
    ]
    queue = (
        VersionedTable(spark, f"{out}/queues")
        .read()
        .select("queue_position", "item.id")
        .collect()
    )
    assert sorted(queue) == list(enumerate(["q1", "p1", "hand", "p2"], 1))


def test_unreadable_files_are_reported(spark, awkward_dir, out):
    experiments.tuned_params_long(spark, awkward_dir, out)
    assert list(read_output_table(spark, out, "unreadable_files").workspace_id) == [1]
    experiments.run_fold_deltas(spark, awkward_dir, out)
    assert set(read_output_table(spark, out, "unreadable_files").file_name) == {
        "dev_metrics.json",
        "conf_metrics.json",
    }


def test_cli_forwards_options_and_writes_result(spark, awkward_dir, out, capsys):
    main(
        [
            "recent_history",
            "--data",
            awkward_dir,
            "--result",
            f"{out}/result",
            "--n-entries",
            "1",
        ]
    )
    assert (
        read_output_table(spark, out, "result").workspace_id.is_unique
        and "open_slots" in capsys.readouterr().out
    )
    with pytest.raises(SystemExit):
        main(["reproduce_stack", "--data", out])
    assert "base_oof is absent" in capsys.readouterr().err

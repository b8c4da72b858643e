"""Streaming output matches batch output regardless of arrival order, micro-batch boundaries and restarts."""

import json
import random
from pathlib import Path

import pytest
from foldwise.sources.store import VersionedTable
from foldwise.streaming.upserts import (
    stream_cards_upsert,
    stream_file_ingest,
    stream_run_decisions,
)
from tests.awkward_tables import (
    POSITIVE_FOLD_DELTAS,
    at,
    make_edge_case_tables,
    make_metrics_json,
)
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    read_output_table,
    write_table,
)

STREAMED_TABLES = {
    "stream_file_ingest": ["download_files"],
    "stream_missing_monitor": ["family_rows"],
    "stream_feature_states": ["family_rows"],
    "stream_exam_drift": ["exam_rows"],
    "stream_exam_predictions": ["exam_rows", "exam_scores"],
    "stream_run_decisions": ["run_files"],
    "stream_cards_upsert": ["card_pushes"],
}
QUARANTINE_BY_JOB = {
    "stream_file_ingest": ("quarantine", 18),
    "stream_exam_predictions": ("unscored_rows", 3),
    "stream_run_decisions": ("quarantine", 9),
    "stream_cards_upsert": ("rejected_pushes", 15),
}


def inject_failure_after_write(monkeypatch) -> None:
    """Fail every micro-batch after its write, so that it is replayed against a table that already has its rows."""
    original_add = VersionedTable.add

    def add_then_fail(table, rows, batch_id=None):
        original_add(table, rows, batch_id)
        raise RuntimeError("stopped on purpose")

    monkeypatch.setattr(VersionedTable, "add", add_then_fail)


def test_late_arriving_original_replaces_rows_from_duplicate_download(
    spark, awkward_dir, tmp_path, out
):
    downloads = make_edge_case_tables()["download_files"]
    table = VersionedTable(spark, f"{out}/dataset_rows")
    for is_duplicate in (True, False):
        batch_files = [
            file
            for file in downloads
            if file["file_path"].endswith("(1).csv") == is_duplicate
        ]
        write_table(tmp_path, "download_files", batch_files, f"part-{is_duplicate}")
        stream_file_ingest(spark, tmp_path, out)
        assert table.read().where("f00 = 9").count() == is_duplicate
    assert_same_rows(
        table.read(), run_reference_sql("ingest_dataset_files", awkward_dir)
    )


def test_run_decision_is_updated_only_by_newer_file_versions(spark, tmp_path, out):
    updates = [
        ("dev_metrics.json", 1, make_metrics_json(POSITIVE_FOLD_DELTAS), ["FOLLOW-UP"]),
        (
            "conf_metrics.json",
            2,
            make_metrics_json(POSITIVE_FOLD_DELTAS * 10),
            ["KEEP"],
        ),
        (
            "dev_metrics.json",
            0,
            make_metrics_json(POSITIVE_FOLD_DELTAS, candidate_mean=0.9),
            ["KEEP"],
        ),
        ("dev_metrics.json", 3, make_metrics_json(POSITIVE_FOLD_DELTAS)[:-1], []),
    ]
    for name, hour, text, expected in updates:
        record = {
            "workspace_id": 1,
            "run_id": "a",
            "file_name": name,
            "written_at": at(hour),
            "file_text": text,
        }
        write_table(tmp_path, "run_files", [record], f"part-{hour}")
        assert [
            row.decision for row in stream_run_decisions(spark, tmp_path, out).collect()
        ] == expected


def test_card_upsert_keeps_earliest_push_per_front_without_state_store(
    spark, tmp_path, out
):
    write_table(
        tmp_path,
        "deck_notes",
        [{"note_id": 1, "deck": "A", "front": "old", "back": "note"}],
    )
    for push_id, hour, expected_push_id in [(5, 2, 5), (6, 3, 5), (4, 2, 4), (9, 1, 9)]:
        cards_json = json.dumps(
            [{"front": front, "back": str(push_id)} for front in ("old", "new")]
        )
        push = {
            "push_id": push_id,
            "deck": "A",
            "pushed_at": at(hour),
            "cards_json": cards_json,
        }
        write_table(tmp_path, "card_pushes", [push], f"part-{push_id}")
        notes = stream_cards_upsert(spark, tmp_path, out).collect()
        assert sorted(notes) == [
            ("A", "new", str(expected_push_id), expected_push_id),
            ("A", "old", "note", None),
        ]
    assert list(Path(out).glob("_checkpoints/*/commits")) and not list(
        Path(out).glob("_checkpoints/*/state")
    )

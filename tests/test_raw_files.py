"""Tables give the same results after a round trip through raw files."""

import calendar
import json
import os
from pathlib import Path

import pytest
from foldwise.functions.features import FEATURES
from foldwise.sources.tables import read_table
from tests.awkward_tables import make_edge_case_tables
from tests.support import assert_same_rows, load


def save(path: Path, content: str, modified_at=None) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content.encode())
    if modified_at:
        os.utime(path, (0, calendar.timegm(modified_at.timetuple())))


@pytest.fixture(scope="module")
def raw_dir(awkward_dir, tmp_path_factory) -> Path:
    """Write the edge-case tables as raw files. Empty files get a newline because Spark skips zero-byte files."""
    root = tmp_path_factory.mktemp("raw") / "with space"
    tables = make_edge_case_tables()
    save(
        root / "train_rows.csv",
        load(awkward_dir, "train_rows")[[*FEATURES, "label"]].to_csv(index=False),
    )
    save(
        root / "exam_rows.csv",
        load(awkward_dir, "exam_rows")[list(FEATURES)].to_csv(
            index=False, na_rep="NaN"
        ),
    )
    save(root / "base_oof.csv", load(awkward_dir, "base_oof").to_csv(index=False))
    for dataset_id, pdf in load(awkward_dir, "family_rows").groupby("dataset_id"):
        content = pdf[[*FEATURES, "label"]].to_csv(index=False)
        save(
            root / f"family_rows/rough_data_{dataset_id} (1).csv",
            content if dataset_id == "00001" else content[:90],
        )
        if dataset_id != "00001":
            save(root / f"family_rows/rough_data_{dataset_id}.csv", content)
    for file in tables["download_files"]:
        save(root / "download_files" / file["file_path"], file["file_text"] or "\n")
    for file in sorted(tables["run_files"], key=lambda file: file["written_at"]):
        directory = (
            root / "run_files" / str(file["workspace_id"]) / (file["run_id"] or "")
        )
        save(directory / file["file_name"], file["file_text"] or "\n")
    for push in tables["card_pushes"]:
        path = root / "card_pushes" / (push["deck"] or "") / f"{push['push_id']}.json"
        save(path, push["cards_json"] or "\n", push["pushed_at"])
    for state in tables["controller_states"]:
        directory = root / "controller_states" / str(state["workspace_id"])
        save(
            directory / "state.json",
            json.dumps(state, default=lambda ts: f"{ts.isoformat()}Z"),
            state["saved_at"],
        )
        if state["queue"]:
            save(directory / "queue.json", json.dumps(state["queue"]))
    return root


def test_row_ids_follow_line_order_across_file_splits(spark, raw_dir, awkward_dir):
    spark.conf.set("spark.sql.files.maxPartitionBytes", 4000)
    try:
        df = read_table(spark, raw_dir, "train_rows")
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    expected_df = read_table(spark, awkward_dir, "train_rows")
    assert_same_rows(df.withColumn("row_id", 3 * df.row_id - 20), expected_df)


def test_csv_with_mismatched_header_is_rejected(spark, tmp_path):
    save(
        tmp_path / "exam_rows.csv",
        ",".join(reversed(FEATURES)) + "\n" + ",".join("1" * 16),
    )
    with pytest.raises(Exception, match="exam_rows.csv"):
        read_table(spark, tmp_path, "exam_rows").collect()

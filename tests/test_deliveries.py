"""Test that byte-range reads match whole-file reads and that incremental profiles match a full recompute."""

import re
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest

from foldwise.plans import ingestion
from foldwise.sources.tables import read_text_files
from tests.awkward_tables import make_edge_case_tables
from tests.support import (
    assert_same_rows,
    load,
    get_physical_plan,
    read_output_table,
    write_table,
)

NUMBER_PATTERN = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", re.ASCII)

# Synthetic test files with intentional data quality issues.
DELIVERIES = {
    "a/t.csv": "\r\n\nx,y,x\r\n1,NaN,.5\n\n1,2\nx,y,x\n1e999,,-3e2\n 1,nan,7",
    "a/t (1).csv": "z\n1\n",
    "a/notes.txt": "x\n5\n",
    "a/blank.csv": "\n\r\n",
    "b c/t (1).csv": "y,\n1000000000.01,a\n1000000000.02,\n",
    "b c/only+header%.csv": "p;q",
    "d/t.csv": "y\n1000000000.03\n",
}


def save(folder: Path, files: dict[str, str]) -> None:
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content.encode())


@pytest.fixture
def small_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", 700)
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def assert_profiles(profile_df, files: dict[str, str]) -> None:
    cells = defaultdict(list)
    for path, content in files.items():
        original_path = re.sub(r" \(1\)\.csv$", ".csv", path)
        lines = [line.split(",") for line in re.split("\r?\n", content) if line]
        if (
            path.endswith(".csv")
            and (path == original_path or original_path not in files)
            and lines
        ):
            for name, *column_cells in zip(
                *(line for line in lines if len(line) == len(lines[0]))
            ):
                cells[original_path.partition("/")[2][:-4], name] += column_cells
    rows = {(row.table_name, row.column_name): row for row in profile_df.collect()}
    assert rows.keys() == cells.keys()
    for key, row in rows.items():
        values = np.sort(
            [
                float(cell)
                for cell in cells[key]
                if NUMBER_PATTERN.fullmatch(cell) and np.isfinite(float(cell))
            ]
        )
        n = len(values)
        n_missing = sum(cell in ("", "NaN") for cell in cells[key])
        assert row[2:5] == (n, n_missing, len(cells[key]) - n - n_missing)
        if not n:
            assert set(row[5:]) == {None}
            continue
        assert (row.mean, row.min_value, row.max_value) == pytest.approx(
            (values.mean(), *values[[0, -1]]), rel=1e-11
        )
        assert row.std == (
            pytest.approx(values.std(ddof=1), rel=1e-5) if n > 1 else None
        )
        for quantile, estimate in zip((0.25, 0.5, 0.75), (row.q1, row.median, row.q3)):
            assert (values < estimate).sum() <= (quantile + 0.001) * n + 1
            assert (values <= estimate).sum() >= (quantile - 0.001) * n - 1


def test_sample_downloads_are_profiled_in_two_updates(spark, sample_dir, out):
    files = dict(load(sample_dir, "download_files")[["file_path", "file_text"]].values)
    assert_profiles(ingestion.profile_csv_deliveries(spark, sample_dir, out), files)
    assert len(list(Path(out, "column_summaries").iterdir())) == 2


def test_profile_updates_incrementally_without_double_counting(spark, tmp_path, out):
    save(
        tmp_path / "first", DELIVERIES | {"a/no bytes.csv": "", "e/gone.csv": "x\n1\n"}
    )
    ingestion.add_csv_deliveries(spark, tmp_path / "first", out)
    save(tmp_path / "first", dict.fromkeys(DELIVERIES, "spoiled\n0\n"))

    rng = np.random.default_rng(0)
    large_files = {
        f"{name}/big.csv": "v\n"
        + "\n".join(map(str, rng.normal(ord(name), size=60_000)))
        for name in "df"
    }
    new_files = large_files | {"e/other.txt": "x"}
    save(tmp_path / "later", new_files)
    profile_df = ingestion.add_csv_deliveries(
        spark, [tmp_path / "later" / name for name in ("d", "e", "f/big.csv")], out
    )
    assert_profiles(
        profile_df,
        {path: content for path, content in DELIVERIES.items() if path != "d/t.csv"}
        | new_files,
    )

    reports = {
        row.file_path: row[3:]
        for row in read_output_table(spark, out, "file_reports").itertuples()
    }
    assert reports["a/t.csv"] == ("used", 4, 1) and reports["a/t (1).csv"] == (
        "second download",
        0,
        0,
    )
    statuses = [
        reports[f"a/{name}"][0] for name in ("notes.txt", "blank.csv", "no bytes.csv")
    ]
    assert statuses == ["not a CSV file", "empty", "empty"]


def test_malformed_file_validation_preserves_line_numbers_across_splits(
    spark, tmp_path, small_splits
):
    (dirty,) = [
        file
        for file in make_edge_case_tables()["download_files"]
        if file["file_path"] == "a/rough_data_11000.csv"
    ]
    content = "\r\n" * 800 + (dirty["file_text"] + "\n" * 900 + "x" * 1500 + "\n") * 3
    files = {
        dirty["file_path"]: content,
        "a/plain_exam_00000.csv": "\n" * 1000 + "wrong\n1\n",
    }
    save(tmp_path / "plain/download_files", files)
    records = [{"file_path": path, "file_text": text} for path, text in files.items()]
    write_table(tmp_path / "table", "download_files", records)

    input_dirs = [tmp_path / "plain", tmp_path / "table"]
    assert_same_rows(
        *(
            ingestion.ingest_dataset_files(spark, folder, folder / "out")
            for folder in input_dirs
        )
    )
    by_range, whole_file = (
        sorted(read_output_table(spark, folder / "out", "quarantine").values.tolist())
        for folder in input_dirs
    )
    assert (
        by_range == whole_file
        and ["a/plain_exam_00000.csv", 1001, "unexpected header", "wrong"] in whole_file
    )

    source = read_text_files(spark, tmp_path / "plain", "download_files")
    lines_df = source.lines(source.files.where("file_path LIKE '%rough%'"))
    assert lines_df.selectExpr("spark_partition_id()").distinct().count() > 5
    assert re.search(
        r"BroadcastHashJoin.*\n(\s*:.*(Project|Filter).*\n)+\s*:.*Scan ExistingRDD",
        get_physical_plan(lines_df),
    )

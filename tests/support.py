"""Helpers for building input tables and comparing results."""

from __future__ import annotations

import io
import math
from contextlib import redirect_stdout
from hashlib import md5
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from foldwise.definitions import build_job_sql
from foldwise.functions.features import FINAL_INPUTS, RAW_INPUTS
from foldwise.sources.schemas import SCHEMAS
from foldwise.sources.store import VersionedTable


def write_table(folder, name: str, records: list[dict], part: str = "part-0") -> None:
    """Write records as a part file of an input table; missing fields are null. Requires an active SparkSession."""
    table_dir = Path(folder) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    pq.write_table(pa.Table.from_pylist(records, schema), table_dir / f"{part}.parquet")


def load(folder, name: str) -> pd.DataFrame:
    """Read an input table into a pandas DataFrame."""
    return pd.read_parquet(Path(folder) / f"{name}.parquet")


def read_output_table(spark, folder: str, name: str) -> pd.DataFrame:
    """Read a job's output table into a pandas DataFrame."""
    return VersionedTable(spark, f"{folder}/{name}").read().toPandas()


def run_reference_sql(job: str, folder) -> pa.Table:
    """Run a job's SQL definition in DuckDB and return the result."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(folder) / f"{name}.parquet"
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return pa.table(connection.sql(build_job_sql(job)))


def _sorted_rows(table: pa.Table) -> list[tuple]:
    key_indices = [
        index
        for index, field in enumerate(table.schema)
        if not pa.types.is_floating(field.type)
    ]
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows,
        key=lambda row: (
            [repr(row[i]) for i in key_indices],
            [v for v in row if isinstance(v, float)],
        ),
    )


def _values_match(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-8, abs_tol=1e-10)
    return a == b


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and allowing floating-point tolerance."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert [field.type.id for field in actual.schema] == [
        field.type.id for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        diffs = {
            name: (a, b)
            for name, a, b in zip(actual.column_names, row, expected_row)
            if not _values_match(a, b)
        }
        assert not diffs, f"{diffs} in {row}"


def get_physical_plan(rows: DataFrame) -> str:
    """Return the formatted physical plan printed by ``explain``."""
    with redirect_stdout(io.StringIO()) as stdout:
        rows.explain("formatted")
    return stdout.getvalue()


def f1_at_threshold(labels, scores, threshold) -> float:
    """Return the F1 score of the predictions ``scores >= threshold``."""
    labels = np.asarray(labels) == 1
    predicted = np.asarray(scores) >= threshold
    return 2 * (labels & predicted).sum() / max(labels.sum() + predicted.sum(), 1)


def best_f1(labels, scores, steps=range(4, 190), resolution=200) -> tuple[float, float]:
    """Return the best threshold and its F1 score using an exhaustive grid search."""
    f1, neg_threshold = max(
        (f1_at_threshold(labels, scores, step / resolution), -step / resolution)
        for step in steps
    )
    return (-neg_threshold, f1) if f1 else (0.5, 0.0)


def reference_folds(
    rows: pd.DataFrame, repeat_no: int = 0, seed: int = 42
) -> np.ndarray:
    """Assign stratified folds by ranking row ID hashes within each label."""
    digests = rows.row_id.map(
        lambda row_id: md5(f"{seed}:{repeat_no}:{row_id}".encode()).hexdigest()
    )
    return (digests.groupby(rows.label).rank().to_numpy().astype(int) - 1) % 5


def reference_logistic_scores(
    inputs, labels, test_inputs, c=1.0, standardise=False, balanced=False
) -> np.ndarray:
    """Fit logistic regression on all training rows with IRLS and return probabilities for ``test_inputs``."""
    inputs, labels, test_inputs = (
        np.asarray(array, float) for array in (inputs, labels, test_inputs)
    )
    if standardise:
        mean = inputs.mean(0)
        scale = np.where(np.ptp(inputs, axis=0) > 0, inputs.std(0), 1)
        inputs, test_inputs = (inputs - mean) / scale, (test_inputs - mean) / scale
    weight = c * (
        np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
        if balanced
        else 1.0
    )
    design = np.c_[np.ones(len(inputs)), inputs]
    penalty = np.diag([0.0] + [1.0] * inputs.shape[1])
    beta = np.zeros(design.shape[1])
    for _ in range(60):
        p = 1 / (1 + np.exp(-design @ beta))
        hessian = design.T * (weight * p * (1 - p)) @ design + penalty
        beta += 0.5 * np.linalg.solve(
            hessian, design.T @ (weight * (labels - p)) - penalty @ beta
        )
    return 1 / (1 + np.exp(-beta[0] - test_inputs @ beta[1:]))


def reference_oof_scores(
    rows: pd.DataFrame, inputs, folds=None, **settings
) -> np.ndarray:
    """Compute out-of-fold probabilities with ``reference_logistic_scores``."""
    folds = reference_folds(rows) if folds is None else folds
    scores = np.zeros(len(rows))
    for fold in range(5):
        train = rows[folds != fold]
        held_out = rows[folds == fold]
        scores[folds == fold] = reference_logistic_scores(
            train[list(inputs)], train.label, held_out[list(inputs)], **settings
        )
    return scores


def reference_pretrained_scores(folder, input_set: str = "engineered") -> np.ndarray:
    """Score the exam (unlabelled) rows in ID order with a logistic head on the latest checkpoint for ``input_set``."""
    job, inputs = (
        ("feature_set_raw", RAW_INPUTS)
        if input_set == "raw"
        else ("feature_set_final", FINAL_INPUTS)
    )
    rows = run_reference_sql(job, folder).to_pandas().sort_values("row_id")
    network = (
        load(folder, "network_weights")
        .query("input_set == @input_set")
        .sort_values("checkpoint_id")
        .iloc[-1]
    )
    is_train = rows.label.notna()
    values = rows[list(inputs)].to_numpy(float)
    values = np.nan_to_num(
        (values - np.nanmean(values[is_train], 0)) / np.nanstd(values[is_train], 0)
    )
    for layer in (1, 2):
        values = np.tanh(
            values @ network[f"weights_{layer}"].reshape(-1, values.shape[1]).T
            + network[f"biases_{layer}"]
        )
    return reference_logistic_scores(
        values[is_train], rows.label[is_train], values[~is_train]
    )


def reference_fold_f1(rows: pd.DataFrame, scores: np.ndarray) -> np.ndarray:
    """Return the F1 score of all 50 folds, tuning each threshold on the other folds of the same repeat."""
    labels, results = rows.label.to_numpy(), []
    for repeat_no in range(10):
        folds = reference_folds(rows, repeat_no)
        for held_out in (folds == fold for fold in range(5)):
            threshold, _ = best_f1(labels[~held_out], scores[~held_out])
            results.append(
                f1_at_threshold(labels[held_out], scores[held_out], threshold)
            )
    return np.array(results)


def read_consistent_oof_cache(folder) -> pd.DataFrame:
    """Return rows present in both out-of-fold score caches with matching labels, sorted by ID."""
    joined = load(folder, "base_oof").merge(load(folder, "extra_oof"))
    return joined.rename(columns={"y": "label"}).sort_values(
        "row_id", ignore_index=True
    )


def reference_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    """Compute ROC AUC as the probability that a positive example ranks above a negative one."""
    return (scores.rank()[labels == 1].mean() - (labels.sum() + 1) / 2) / (
        labels == 0
    ).sum()


def read_prediction_lines(folder: str) -> list[str]:
    """Read predictions from a job's output CSV files, in file and line order."""
    files = [
        path.read_text().splitlines()
        for path in sorted(Path(folder).glob("predictions_csv/*/part-*.csv"))
    ]
    assert all(lines[0] == "label" for lines in files)
    return [line for lines in files for line in lines[1:]]


def reference_ks_statistic(a: np.ndarray, b: np.ndarray) -> float:
    """Compute the two-sample Kolmogorov-Smirnov statistic. Both samples must be sorted."""
    pooled = np.r_[a, b]
    return abs(
        a.searchsorted(pooled, "right") / len(a)
        - b.searchsorted(pooled, "right") / len(b)
    ).max()

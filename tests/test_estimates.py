"""Test that estimates and searches match brute-force results within their documented error bounds."""

import math
from itertools import combinations, product

import numpy as np
import pandas as pd
import pytest

from foldwise.functions.features import FEATURES
from foldwise.operators import neighbours
from foldwise.operators.pairwise import pairwise_moments
from foldwise.operators.sums import aggregate_vectors
from foldwise.plans import evaluation, family, profiling
from tests.support import best_f1, load, reference_ks_statistic


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def get_features_by_dataset(folder) -> dict[tuple[str, str], pd.Series]:
    datasets = load(folder, "family_rows").set_index("label").groupby("dataset_id")
    return {
        (dataset, feature): group[feature]
        for dataset, group in datasets
        for feature in FEATURES
    }


def test_missingness_statistics_match_full_contingency_table(spark, folder):
    results = (
        profiling.missing_label_test(spark, folder)
        .toPandas()
        .set_index(["dataset_id", "feature"])
    )
    incomplete = {
        key: column
        for key, column in get_features_by_dataset(folder).items()
        if column.isna().sum() > 10
    }
    assert set(results.index) == set(incomplete)
    for key, column in incomplete.items():
        observed = np.histogram2d(
            column.isna(), column.index, bins=2, range=[[0, 1], [0, 1]]
        )[0]
        expected = np.outer(observed.sum(1), observed.sum(0)) / observed.sum()
        chi2 = (
            (np.maximum(abs(observed - expected) - 0.5, 0) ** 2 / expected).sum()
            if expected.all()
            else 0
        )
        mi = (
            observed[observed > 0]
            * np.log(observed[observed > 0] / expected[observed > 0])
        ).sum() / observed.sum()
        row = results.loc[key]
        p_value = math.erfc(math.sqrt(chi2 / 2))
        assert (row.chi2, row.mutual_info) == pytest.approx((chi2, mi))
        assert row.p_value == pytest.approx(
            p_value, rel=1e-9, abs=0
        ) and row.label_dependent == (p_value < 0.01)
        assert row.rate_missing == pytest.approx(observed[1, 1] / observed[1].sum())
        if observed[0].any():
            assert row.rate_ratio == pytest.approx(
                row.rate_missing / max(observed[0, 1] / observed[0].sum(), 0.001)
            )
        else:
            assert np.isnan([row.rate_present, row.rate_ratio]).all()


def test_approximate_quartiles_are_within_rank_error_bound(spark, folder):
    estimated = (
        profiling.approx_feature_quantiles(spark, folder)
        .toPandas()
        .set_index(["dataset_id", "feature"])
    )
    for key, column in get_features_by_dataset(folder).items():
        row, n = estimated.loc[key], column.count()
        np.testing.assert_array_equal(
            [row.n_present, row.min_value, row.max_value],
            [n, column.min(), column.max()],
        )
        for name, quantile in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            assert (column < row[name]).sum() <= (quantile + 0.001) * n + 1
            assert (column <= row[name]).sum() >= (quantile - 0.001) * n - 1


def test_approximate_ks_statistics_are_within_tolerance(spark, folder):
    samples = {
        key: np.sort(column.dropna())
        for key, column in get_features_by_dataset(folder).items()
        if column.count()
    }
    estimated = family.approx_drift_matrix(spark, folder).collect()
    assert len(estimated) == sum(a[1] == b[1] for a, b in combinations(samples, 2))
    for row in estimated:
        a, b = samples[row.dataset_a, row.feature], samples[row.dataset_b, row.feature]
        assert (row.n_a, row.n_b) == (len(a), len(b)) and row.dataset_a < row.dataset_b
        assert row.ks == pytest.approx(reference_ks_statistic(a, b), abs=0.01)


def test_kde_error_is_within_one_percent_of_peak_density(spark, folder):
    columns = get_features_by_dataset(folder)
    excluded = {
        key[1]
        for key, column in columns.items()
        if column.isna().mean() > 0.05 or column.kurt() > 5 or column.std() > 10
    }
    curves = (
        family.clean_feature_density(spark, folder)
        .toPandas()
        .sort_values("point_no")
        .groupby(["dataset_id", "feature"])
    )
    assert set(curves.groups) == {
        key
        for key, column in columns.items()
        if key[1] not in excluded and column.nunique() > 1
    }
    for key, curve in curves:
        values = columns[key].dropna().to_numpy()
        grid = np.linspace(
            values.min() - np.ptp(values) / 2, values.max() + np.ptp(values) / 2, 1000
        )
        bandwidth = values.std(ddof=1) * len(values) ** -0.2
        exact = np.exp(-0.5 * ((grid[:, None] - values) / bandwidth) ** 2).mean(1) / (
            bandwidth * math.sqrt(2 * math.pi)
        )
        np.testing.assert_allclose(curve.x, grid, atol=1e-9)
        np.testing.assert_allclose(
            curve.density, exact, atol=0.01 * exact.max(), rtol=0
        )


def reference_mutual_info(values: np.ndarray, labels: np.ndarray) -> float:
    digamma = np.r_[
        np.nan, -np.euler_gamma + np.r_[0, np.cumsum(1 / np.arange(1, len(values)))]
    ]
    distances = abs(values[:, None] - values)
    radius = np.sort(np.where(labels[:, None] == labels, distances, np.inf), axis=1)[
        :, [3]
    ]
    count_terms = (
        digamma[(distances < radius).sum(1)] + digamma[np.bincount(labels)[labels]]
    )
    return max(digamma[len(values)] + digamma[3] - count_terms.mean(), 0)


def test_knn_mutual_info_is_exact_without_ties(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 16)
    rng = np.random.default_rng(3)
    labels = (rng.random(600) < 0.2).astype("int32")
    pdf = pd.DataFrame(
        {
            "row_id": range(600),
            "label": labels,
            "a": rng.normal(labels),
            "b": rng.normal(5e4, 1 + 9 * labels),
        }
    )
    for row in neighbours.knn_mutual_information(
        spark.createDataFrame(pdf), ["a", "b"]
    ).collect():
        assert row.mutual_info == pytest.approx(
            reference_mutual_info(pdf[row.feature].to_numpy(), labels), abs=1e-8
        )


def test_knn_mutual_info_handles_missing_values_and_ties(spark, folder):
    train = load(folder, "train_rows")
    rng = np.random.default_rng(0)
    estimated = (
        profiling.neighbour_mutual_info(spark, folder).toPandas().sort_values("mi_rank")
    )
    assert estimated.mutual_info.is_monotonic_decreasing and list(
        estimated.mi_rank
    ) == list(range(1, 17))
    for row in estimated.itertuples():
        values = (
            train[row.feature]
            .fillna(train[row.feature].quantile())
            .fillna(0)
            .to_numpy()
        )
        expected = reference_mutual_info(
            values + 1e-8 * rng.normal(size=len(train)), train.label.to_numpy()
        )
        assert row.mutual_info == pytest.approx(
            expected, abs=0.003 + 1.2 / len(train) ** 0.5
        )


@pytest.mark.parametrize("n_positive", [0, 3])
def test_knn_mutual_info_requires_four_rows_per_label(spark, n_positive):
    df = spark.range(30).selectExpr(
        "id AS row_id", f"int(id < {n_positive}) AS label", "double(id) AS a"
    )
    assert neighbours.knn_mutual_information(df, ["a"]).first().mutual_info is None


def test_blend_search_matches_exhaustive_grid_search(spark, awkward_dir):
    cache = load(awkward_dir, "base_oof")
    scores = cache[["xgb", "mlp", "rf", "lgbm"]].to_numpy().T
    labels = cache.y.to_numpy()

    def find_best_blend(candidates) -> tuple[float, ...]:
        normalised = [
            [w / np.cumsum(weights)[-1] for w in weights]
            for weights in candidates
            if sum(weights) >= 0.01
        ]
        results = [
            (
                *weights,
                *best_f1(
                    labels, sum(w * s for w, s in zip(weights, scores)), range(10, 190)
                ),
            )
            for weights in normalised
        ]
        return max(results, key=lambda blend: blend[-1])

    coarse = find_best_blend(product([0, 0.25, 0.5, 0.75, 1], repeat=4))
    offsets = product([-0.15, -0.1, -0.05, 0, 0.05, 0.1, 0.15], repeat=4)
    fine = find_best_blend(
        np.maximum(np.add(coarse[:4], offset), 0) for offset in offsets
    )
    expected = {
        "equal": find_best_blend([[1, 1, 1, 1]]),
        "coarse": coarse,
        "fine": fine if fine[-1] > coarse[-1] else coarse,
    }
    actual = {
        stage: values
        for stage, *values in evaluation.blend_weight_search(
            spark, awkward_dir
        ).collect()
    }
    assert actual == {
        stage: pytest.approx(list(values), abs=1e-6)
        for stage, values in expected.items()
    }


def test_pairwise_correlation_handles_large_offset_and_partly_constant_column(spark):
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame({"a": rng.normal(size=500)})
    pdf["far"] = 1e9 + pdf.a + rng.normal(size=500)
    pdf["steps"] = np.where(pdf.index < 250, 0.1, pdf.a)
    pdf["first_half"] = pdf.a.where(pdf.index < 250)
    df = spark.createDataFrame(pdf).replace(float("nan"), None)
    correlations = {
        (row.column_a, row.column_b): row.r
        for row in pairwise_moments(df, pdf.columns).collect()
    }
    assert correlations["a", "far"] == pytest.approx(pdf.a.corr(pdf.far), rel=1e-9)
    assert correlations["steps", "first_half"] is None


@pytest.mark.parametrize("n_partitions, n_values", [(3, 0), (3, 10**9), (40, 0)])
def test_vector_aggregation_is_independent_of_partition_count(
    spark, n_partitions, n_values
):
    def compute_partial_sums(batch):
        return [
            (key, np.array([len(batch), key * batch["id"].to_numpy().sum()]))
            for key in (1, 2)
        ]

    totals = aggregate_vectors(
        spark.range(0, 100, 1, n_partitions),
        compute_partial_sums,
        n_partitions,
        n_values,
    )
    assert {key: list(total) for key, total in totals.items()} == {
        1: [100, 4950],
        2: [100, 9900],
    }

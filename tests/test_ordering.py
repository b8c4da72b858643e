"""Ranks, quantiles and folds are exact regardless of value distribution or partitioning."""

from fractions import Fraction

import numpy as np
import pandas as pd
import pytest

from foldwise.operators import ordering, rank_statistics
from foldwise.operators.folds import assign_folds, with_fold_columns
from foldwise.operators.profile import feature_summary
from tests.support import reference_folds, reference_ks_statistic

COLUMNS = ["hot", "narrow", "wide", "constant", "sparse", "empty"]


@pytest.fixture(scope="module")
def values() -> pd.DataFrame:
    rng, n = np.random.default_rng(0), 30_000
    pdf = pd.DataFrame(
        {
            "row_id": np.arange(n),
            "part": np.repeat(
                ["large", "one", "two", "three", "four", "rest"],
                [24_000, 1, 2, 3, 4, n - 24_010],
            ),
            "hot": np.where(rng.random(n) < 1 / 3, 0.0, rng.normal(size=n)),
            "narrow": 1e9 + rng.normal(size=n) / 100,
            "wide": rng.standard_cauchy(n) ** 9,
            "constant": 0.1,
            "sparse": np.where(rng.random(n) < 0.999, np.nan, rng.integers(0, 5, n)),
            "empty": np.nan,
        }
    )
    pdf["label"] = (pdf.hot + rng.normal(size=n) > 1.5).astype("int32")
    return pdf.sample(frac=1, random_state=0)


@pytest.fixture(scope="module")
def rows(spark, values):
    return (
        spark.createDataFrame(values).replace(float("nan"), None).repartition(7).cache()
    )


def test_average_ranks_match_pandas(rows, values):
    ranked = ordering.average_ranks(rows, COLUMNS, ["part"], ["row_id"]).toPandas()
    actual = ranked.pivot(index="row_id", columns="feature", values="rank").reindex(
        columns=COLUMNS
    )
    expected = values.set_index("row_id").sort_index().groupby("part")[COLUMNS].rank()
    np.testing.assert_array_equal(actual, expected)


@pytest.mark.parametrize(
    "window_limit",
    [ordering.MAX_CELLS_PER_WINDOW, 0],
    ids=["one window", "split window"],
)
def test_exact_quantiles_match_pandas(rows, values, monkeypatch, window_limit):
    monkeypatch.setattr(ordering, "MAX_CELLS_PER_WINDOW", window_limit)
    probabilities = {
        "low": Fraction(0),
        "near": Fraction(5001, 10_000),
        "high": Fraction(1),
    } | ordering.QUARTILES
    actual = (
        ordering.exact_quantiles(rows, COLUMNS, probabilities, ["part"])
        .toPandas()
        .set_index(["part", "feature"])
    )
    grouped = (
        values.melt("part", COLUMNS, "feature")
        .dropna()
        .groupby(["part", "feature"])
        .value
    )
    for name, probability in probabilities.items():
        np.testing.assert_allclose(
            actual[name].sort_index(), grouped.quantile(float(probability)), rtol=1e-11
        )


@pytest.mark.parametrize(
    "window_limit",
    [ordering.MAX_CELLS_PER_WINDOW, 0],
    ids=["one window", "split window"],
)
def test_training_fold_quantiles_match_pandas_for_skewed_folds(
    rows, values, monkeypatch, window_limit
):
    monkeypatch.setattr(ordering, "MAX_CELLS_PER_WINDOW", window_limit)
    folds_df = rows.selectExpr("*", "IF(wide > 1, 2, row_id % 2) AS fold")
    folds = (values.row_id % 2).mask(values.wide > 1, 2)
    inputs = {name: [name] * 4 for name in COLUMNS} | {
        "filled": [f"coalesce(sparse, -({fold}D))" for fold in range(4)]
    }
    actual = ordering.training_fold_quantiles(
        folds_df, inputs, ordering.QUARTILES
    ).toPandas()
    assert len(actual) == 4 * (len(inputs) - 1)
    for row in actual.itertuples():
        column = values.assign(filled=values["sparse"].fillna(-row.fold))[row.feature]
        np.testing.assert_allclose(
            row[3:], column[folds != row.fold].quantile([0.25, 0.5, 0.75]), rtol=1e-11
        )


def test_two_level_sketch_merge_preserves_rank_error_bound(rows, values, monkeypatch):
    monkeypatch.setattr("foldwise.operators.sketches.FAN_IN", 2)
    (actual,) = ordering.sketch(rows, ["wide"], [0, 0.1, 0.5, 1], 200).collect()
    assert actual.n_present == len(values) and actual.edges[::3] == [
        values.wide.min(),
        values.wide.max(),
    ]
    assert [
        (values.wide <= edge).mean() for edge in actual.edges[1:3]
    ] == pytest.approx([0.1, 0.5], abs=1 / 200)


@pytest.mark.parametrize(
    "window_limit",
    [ordering.MAX_CELLS_PER_WINDOW, 0],
    ids=["one window", "split window"],
)
def test_equal_frequency_bins_match_full_ranking(
    rows, values, monkeypatch, window_limit
):
    monkeypatch.setattr(ordering, "MAX_CELLS_PER_WINDOW", window_limit)
    bins = (
        ordering.equal_frequency_bins(rows, COLUMNS, 32, ["part"])
        .toPandas()
        .sort_values(["part", "feature", "bin_no"])
    )
    melted = values.melt(["part", "label"], COLUMNS, "feature").dropna()
    grouped = melted.groupby(["part", "feature"]).value
    melted["bin_no"] = (
        32 * (grouped.rank(method="min") - 1) // grouped.transform("size")
    )
    expected = melted.groupby(["part", "feature", "bin_no"], as_index=False).label.agg(
        ["size", "sum"]
    )
    np.testing.assert_array_equal(
        bins[["part", "feature", "bin_no", "n_rows", "n_positive"]], expected
    )


@pytest.fixture
def short_stretches(spark, monkeypatch):
    """Split the sorted values into small chunks so that ties cross many chunk boundaries."""
    monkeypatch.setattr(rank_statistics, "STRETCH_ROWS", 1)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 777)
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_spearman_matches_pandas_across_chunks(rows, values, short_stretches):
    actual = rank_statistics.spearman_with_label(
        rows, COLUMNS, feature_summary(rows, COLUMNS, ["part"]), "part"
    ).toPandas()
    expected = (
        values.groupby("part")[[*COLUMNS, "label"]]
        .corr("spearman")
        .label.drop("label", level=1)
        .dropna()
    )
    assert actual.dropna().set_index(
        ["part", "feature"]
    ).rho.to_dict() == pytest.approx(expected.to_dict())


def test_ks_distances_match_brute_force_reference(rows, values, short_stretches):
    anchors = ["rest", "two", "absent"]
    actual = rank_statistics.ks_distances(
        rows, COLUMNS, feature_summary(rows, COLUMNS, ["part"]), "part", anchors
    ).collect()
    samples = {
        key: np.sort(sample)
        for key, sample in values.melt("part", COLUMNS, "feature")
        .dropna()
        .groupby(["part", "feature"])
        .value
    }
    assert {
        (row.anchor, row.part, row.feature): row.ks for row in actual
    } == pytest.approx(
        {
            (anchor, part, feature): reference_ks_statistic(
                sample, samples[anchor, feature]
            )
            for anchor in anchors
            for (part, feature), sample in samples.items()
            if part != anchor and (anchor, feature) in samples
        }
    )


def test_only_single_value_ranges_can_be_oversized(rows):
    ranges = (
        ordering.assign_value_ranges(rows, COLUMNS[:4])
        .toPandas()
        .groupby(["feature", "range_no"])
        .value
    )
    assert ranges.size()[ranges.nunique() > 1].max() < rows.count() / 12
    assert all(range_no % 2 for _, range_no in ranges.size().nlargest(2).index)


def test_approximate_percentile_ranks_are_accurate_and_monotonic(rows, values):
    estimated = ordering.approximate_rank_shares(rows, COLUMNS, ["row_id"]).toPandas()
    assert len(estimated) == values[COLUMNS].count().sum()
    for _, group in estimated.sort_values("value").groupby("feature"):
        assert (group.rank_share - group.value.rank(pct=True)).abs().max() <= 0.002
        assert (
            group.rank_share.is_monotonic_increasing
            and group.rank_share.between(0, 1).all()
        )
        assert group.groupby("value").rank_share.nunique().eq(1).all()


def test_too_many_groups_raises_before_broadcast(rows, monkeypatch):
    monkeypatch.setattr(ordering, "MAX_EDGES", 1000)
    with pytest.raises(ValueError, match="coarser keys"):
        ordering.average_ranks(rows.limit(100), ["hot"], ["row_id"])


def test_folds_depend_only_on_ids_labels_and_seed(spark):
    df = spark.range(-50, 950).selectExpr("id AS row_id", "int(id % 11 = 0) AS label")
    folds = with_fold_columns(df.repartition(13), repeats=2, seed=7).toPandas()
    np.testing.assert_array_equal(
        folds.fold, reference_folds(folds, repeat_no=0, seed=7)
    )
    np.testing.assert_array_equal(
        folds.fold_1, reference_folds(folds, repeat_no=1, seed=7)
    )
    assert (folds.fold != reference_folds(folds, repeat_no=0, seed=42)).mean() > 0.6


def test_folds_are_stratified_by_group_and_label(spark):
    df = spark.range(503).selectExpr(
        "id AS row_id", "int(id < 3) AS label", "id % 2 AS part"
    )
    folds = assign_folds(df, keys=["part"]).toPandas()
    sizes = pd.crosstab([folds.part, folds.label], folds.fold)
    assert (sizes.max(axis=1) - sizes.min(axis=1)).max() == 1

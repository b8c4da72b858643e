"""Test calibration, preprocessing variants, feature permutation, nested estimates and refits against reference code."""

import json
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from foldwise.functions.features import FEATURES
from foldwise.learning import settings
from foldwise.operators.shuffling import permute_each_input
from foldwise.sources.store import VersionedTable
from tests.awkward_tables import at
from tests.support import load, reference_logistic_scores, write_table


def reference_isotonic_scores(
    scores: pd.Series, labels: pd.Series, test_scores: pd.Series
) -> np.ndarray:
    by_score = labels.groupby(scores).agg(["sum", "count"])
    pools = []
    for total, size in by_score.to_numpy():
        pools.append(np.array([total, size, 1]))
        while (
            len(pools) > 1 and pools[-2][0] * pools[-1][1] > pools[-1][0] * pools[-2][1]
        ):
            pools.append(pools.pop() + pools.pop())
    return np.interp(
        test_scores,
        by_score.index,
        [total / size for total, size, n_scores in pools for _ in range(n_scores)],
    )


def reference_variant_scores(
    train: pd.DataFrame, is_train: np.ndarray, tail_transform: str, imputation: str
) -> np.ndarray:
    features = train[list(FEATURES)].copy()
    heavy_tailed = ["f09", "f15"]
    if tail_transform == "winsorised":
        features[heavy_tailed] = features[heavy_tailed].clip(
            *features[heavy_tailed][is_train].quantile([0.01, 0.99]).to_numpy(), axis=1
        )
    elif tail_transform == "signed_log":
        features[heavy_tailed] = np.sign(features[heavy_tailed]) * np.log1p(
            features[heavy_tailed].abs()
        )
    inputs = features.fillna(features[is_train].median())
    design = np.c_[np.ones(len(train)), inputs.drop(columns=["f11", "f15"])]
    for name in ("f11", "f15") * (imputation == "regression"):
        observed = is_train & features[name].notna()
        inputs[name] = features[name].fillna(
            pd.Series(
                design @ np.linalg.lstsq(design[observed], features[name][observed])[0]
            )
        )
    if imputation == "median_flags":
        inputs = inputs.assign(
            a=features.f11.isna(),
            b=features.f15.isna(),
            both=features.f11.isna() & features.f15.isna(),
        )
    inputs = inputs.assign(square=inputs.f12**2).astype(float)
    q1, median, q3 = inputs[is_train].quantile([0.25, 0.5, 0.75]).to_numpy()
    scaled = (inputs - median) / np.where(q3 > q1, q3 - q1, 1)
    return reference_logistic_scores(
        scaled[is_train], train.label[is_train], scaled[~is_train], balanced=True
    )


def test_permutes_one_feature_at_a_time_within_folds(spark):
    df = spark.range(200).selectExpr(
        "id AS row_id", "int(id % 5) AS fold", "id AS a", "id AS b"
    )
    permuted = (
        permute_each_input(df, ["a", "b"], 2, seed=1).toPandas().sort_values("row_id")
    )
    permutations = set()
    for (feature, _), group in permuted.groupby(["feature", "draw_no"]):
        assert (
            sorted(group[feature])
            == list(group["b" if feature == "a" else "a"])
            == list(range(200))
        )
        assert (group[feature] % 5 == group.fold).all() and (
            group[feature] == group.row_id
        ).mean() < 0.1
        permutations.add(tuple(group[feature]))
    assert len(permutations) == 2

"""Detect feature distribution drift between datasets or splits."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from foldwise.functions.identifiers import DATASET_IDS
from foldwise.functions.sql import (
    with_derived_columns,
    to_aliased_columns,
    number,
    over,
    text,
)
from foldwise.functions.statistics import exact_product
from foldwise.operators.ordering import sketch
from foldwise.operators.pairwise import pairwise_moments
from foldwise.runtime import run_concurrently, reliable_checkpoint

# Large-sample critical values of the two-sample Kolmogorov-Smirnov test, by significance level.
KS_CRITICAL = {0.01: 1.6276, 0.001: 1.9495}


def _is_significant(alpha: float) -> str:
    return f"((ks > {number(KS_CRITICAL[alpha])} * ks_scale) IS TRUE)"


def compare_to_anchor(
    summary: DataFrame, distances: DataFrame, alpha: float = 0.01
) -> DataFrame:
    """Return each dataset's feature statistics, flagging drift from the anchor and counting the drifted datasets."""
    compared = with_derived_columns(
        summary.join(distances, ["dataset_id", "feature"], "left"),
        differs=_is_significant(alpha),
    )
    return compared.selectExpr(
        *("dataset_id", "feature", "n_rows", "n_positive", "n_present"),
        *(
            "mean",
            "std",
            "skewness",
            "kurtosis",
            "min_value",
            "max_value",
            "ks",
            "differs",
        ),
        f"count_if(differs) {over(['feature'])} AS n_differing",
    )


def baseline_changes(
    summary: DataFrame, distances: DataFrame, baseline: str, alpha: float = 0.001
) -> DataFrame:
    """Return features that drifted from ``baseline`` or whose missing rate changed by over one percentage point."""
    is_baseline = f"dataset_id = {text(baseline)}"
    stat_columns = ("n_rows", "n_missing", "missing_pct", "mean", "std")
    with_baseline = with_derived_columns(
        summary,
        **{
            f"base_{name}": f"max(IF({is_baseline}, {name}, NULL)) {over(['feature'])}"
            for name in stat_columns
        },
    )
    scaled_missing_diff = f"abs({exact_product('n_missing', 'base_n_rows')} - {exact_product('base_n_missing', 'n_rows')})"
    exceeds_missing_threshold = (
        f"100 * {scaled_missing_diff} > {exact_product('n_rows', 'base_n_rows')}"
    )
    changes = with_derived_columns(
        with_baseline.where(f"NOT {is_baseline}").join(
            distances, ["dataset_id", "feature"], "left"
        ),
        shifted=_is_significant(alpha),
        mean_delta="IF(shifted, mean - base_mean, NULL)",
        std_delta="IF(shifted, std - base_std, NULL)",
        missing_delta_pp=f"IF({exceeds_missing_threshold}, missing_pct - base_missing_pct, NULL)",
    )
    return changes.where("shifted OR missing_delta_pp IS NOT NULL").select(
        "dataset_id",
        "feature",
        "ks",
        "shifted",
        "mean_delta",
        "std_delta",
        "missing_delta_pp",
    )


def summarise_exam_drift(
    split_summary: DataFrame, distances: DataFrame, alpha: float = 0.01
) -> DataFrame:
    """Summarise each feature's drift between the training and exam splits."""
    return split_summary.join(distances, "feature", "left").selectExpr(
        "feature",
        "n_present AS n_train",
        "exam_n_present AS n_exam",
        "ks",
        f"{_is_significant(alpha)} AS differs",
        "exam_mean - mean AS mean_delta",
        "exam_std - std AS std_delta",
        "exam_missing_pct - missing_pct AS missing_delta_pp",
    )


def approximate_distance_matrix(
    family: DataFrame, features: Sequence[str], n_edges: int = 256
) -> DataFrame:
    """Estimate the KS distance between each pair of datasets to within ``1.5 / n_edges``, in a single scan.

    Builds a quantile sketch per dataset and feature, then compares each feature's sketches (at most 32) in one task.
    """
    probabilities = [(index + 0.5) / n_edges for index in range(n_edges)]
    sketches = sketch(
        family, features, probabilities, 4 * n_edges, ["dataset_id"]
    ).where("n_present > 0")
    string_fields = [
        (name, pa.string()) for name in ("feature", "dataset_a", "dataset_b")
    ]
    schema = pa.schema(
        [*string_fields, ("n_a", pa.int64()), ("n_b", pa.int64()), ("ks", pa.float64())]
    )

    def compute_pairwise_ks(group: pa.Table) -> pa.Table:
        datasets = [
            row | {"edges": np.array(row["edges"])}
            for row in group.sort_by("dataset_id").to_pylist()
        ]
        records = []
        for a, b in combinations(datasets, 2):
            all_edges = np.concatenate([a["edges"], b["edges"]])
            max_rank_diff = np.abs(
                a["edges"].searchsorted(all_edges, "right")
                - b["edges"].searchsorted(all_edges, "right")
            ).max()
            record = (
                a["feature"],
                a["dataset_id"],
                b["dataset_id"],
                a["n_present"],
                b["n_present"],
                max_rank_diff / n_edges,
            )
            records.append(dict(zip(schema.names, record)))
        return pa.Table.from_pylist(records, schema)

    return sketches.groupBy("feature").applyInArrow(
        compute_pairwise_ks, from_arrow_schema(schema)
    )


def positional_dependence(family: DataFrame, feature: str) -> DataFrame:
    """Compute label agreement and the correlation of ``feature`` for each pair of datasets, aligned on ``row_no``.

    Pivots to one row per ``row_no`` with a column per dataset (at most 32), so row pairs are never materialised.
    """

    def compute_dataset_moments(column: str) -> DataFrame:
        pivot_exprs = {
            dataset: f"try_element_at(cells, '{dataset}').{column}"
            for dataset in DATASET_IDS
        }
        return pairwise_moments(
            shared_positions.select(*to_aliased_columns(**pivot_exprs)), DATASET_IDS
        )

    map_entry_expr = (
        f"struct(dataset_id, struct(double(label) AS label, {feature} AS value))"
    )
    all_positions = family.groupBy("row_no").agg(
        *to_aliased_columns(cells=f"map_from_entries(collect_list({map_entry_expr}))")
    )
    shared_positions = reliable_checkpoint(all_positions.where("size(cells) > 1"))
    label_moments, value_moments = run_concurrently(
        family.sparkSession,
        lambda: compute_dataset_moments("label"),
        lambda: compute_dataset_moments("value"),
    )
    value_moments = value_moments.selectExpr(
        "column_a", "column_b", "n_pairs AS n_values", "r AS value_r"
    )
    chance_agreement_expr = "mean_a * mean_b + (1 - mean_a) * (1 - mean_b)"
    return label_moments.join(
        value_moments, ["column_a", "column_b"], "left"
    ).selectExpr(
        "column_a AS dataset_a",
        "column_b AS dataset_b",
        "n_pairs AS n_shared",
        f"abs(rint(({chance_agreement_expr} + 2 * covariance) * n_pairs)) / n_pairs AS label_agreement",
        f"{chance_agreement_expr} AS chance_agreement",
        f"coalesce(n_values, 0) AS n_{feature}",
        f"value_r AS {feature}_r",
    )

"""Estimate mutual information between continuous features and the label using k-nearest neighbours.

Implements the estimator from Ross, "Mutual Information between Discrete and Continuous Data Sets" (2014).
In one dimension a row's neighbours are adjacent in sort order, so ranking avoids computing all pairwise distances.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.functions.sql import (
    with_derived_columns,
    to_aliased_columns,
    number,
    over,
)
from foldwise.functions.statistics import digamma
from foldwise.operators.folds import SEED
from foldwise.operators.ordering import running_counts
from foldwise.operators.preparation import fit_medians, rescale
from foldwise.operators.profile import feature_summary
from foldwise.runtime import run_concurrently, reliable_checkpoint, materialize_summary

JITTER_SCALE = 1e-8
BLOCK_ROWS = 4096


def _standardise_with_jitter(
    rows: DataFrame, features: Sequence[str], scales: DataFrame, seed: int
) -> DataFrame:
    """Standardise the features and add a small jitter to break ties.

    Imputed nulls, the largest group of ties, map to 0, where floating-point resolution is highest.
    """
    jitter_exprs = {
        feature: f"coalesce({feature}, 0) + xxhash64({int(seed)}, {index}, row_id) * {number(JITTER_SCALE / 2**63)}"
        for index, feature in enumerate(features)
    }
    return rescale(rows, features, scales).select(
        "label", *to_aliased_columns(**jitter_exprs)
    )


def _knn_intervals(jittered: DataFrame, features: Sequence[str], k: int) -> DataFrame:
    """Return, per row and feature, the interval around the value that extends to its k-th nearest same-label neighbour.

    Rows are partitioned into blocks by rank, and rows near a block boundary are replicated into the adjacent block.
    """
    ranked = running_counts(jittered, features, ["label"], n="1")
    blocks = ranked.selectExpr(
        "*",
        f"explode(sequence((n_below - {k}) DIV {BLOCK_ROWS}, (n_below + {k}) DIV {BLOCK_ROWS})) AS block",
    )
    block_window = over(["feature", "label", "block"], "value")
    neighbour_exprs = {
        f"{side}_{offset}": f"{side}(value, {offset}) {block_window}"
        for side in ("lag", "lead")
        for offset in range(1, k + 1)
    }
    with_neighbours = with_derived_columns(blocks, **neighbour_exprs).where(
        f"block = n_below DIV {BLOCK_ROWS}"
    )

    def distance_expr(side: str, offset: int) -> str:
        return (
            f"coalesce(abs({side}_{offset} - value), double('inf'))" if offset else "0D"
        )

    def bound_expr(side: str, fallback_expr: str) -> str:
        """Use the neighbour's exact value when it bounds the interval, since ``value +/- radius`` may round past it."""
        when_clauses = " ".join(
            f"WHEN {distance_expr(side, offset)} THEN {side}_{offset}"
            for offset in range(1, k + 1)
        )
        return f"CASE radius {when_clauses} ELSE {fallback_expr} END"

    candidate_radii = ", ".join(
        f"greatest({distance_expr('lag', n_left)}, {distance_expr('lead', k - n_left)})"
        for n_left in range(k + 1)
    )
    with_radius = with_derived_columns(
        with_neighbours, radius=f"least({candidate_radii})"
    )
    return with_radius.select(
        *to_aliased_columns(
            source="feature",
            start=bound_expr("lag", "value - radius"),
            stop=bound_expr("lead", "value + radius"),
        ),
        "value",
    )


def knn_mutual_information(
    rows: DataFrame, features: Sequence[str], k: int = 3, seed: int = SEED
) -> DataFrame:
    """Estimate each feature's ``mutual_info`` with the label in nats; null unless both classes have over ``k`` rows."""
    summary, medians = run_concurrently(
        rows.sparkSession,
        lambda: materialize_summary(feature_summary(rows, features)),
        lambda: fit_medians(rows, features),
    )
    scales = summary.join(medians, "feature").selectExpr(
        "feature", "median AS center", "std AS spread"
    )
    intervals = reliable_checkpoint(
        _knn_intervals(
            _standardise_with_jitter(rows, features, scales, seed), features, k
        )
    )

    points = with_derived_columns(
        intervals, owner="monotonically_increasing_id()"
    ).unpivot(["source", "owner"], ["start", "value", "stop"], "kind", "point")
    cumulative_counts = running_counts(
        points, ["point"], ["source"], ["owner", "kind"], n="int(kind = 'value')"
    )
    neighbour_terms = (
        cumulative_counts.where("kind != 'value'")
        .groupBy("source", "owner")
        .agg(
            *to_aliased_columns(
                n_closer=f"greatest(sum(IF(kind = 'stop', n_below, -n_through)), {k})"
            )
        )
        .groupBy(F.col("source").alias("feature"))
        .agg(*to_aliased_columns(crowding=f"avg({digamma('n_closer')})"))
    )

    feature_stats = with_derived_columns(
        summary.join(neighbour_terms, "feature", "left"),
        n_negative="n_rows - n_positive",
    )
    class_term = f"(n_positive * {digamma('n_positive')} + n_negative * {digamma('n_negative')}) / n_rows"
    mutual_info_expr = f"greatest({digamma('n_rows')} + {digamma(str(k))} - {class_term} - crowding, 0D)"
    estimates = with_derived_columns(
        feature_stats,
        mutual_info=f"IF(least(n_positive, n_negative) > {k}, {mutual_info_expr}, NULL)",
    )
    return estimates.selectExpr(
        "feature",
        "n_rows",
        "mutual_info",
        f"row_number() {over((), 'mutual_info DESC, feature')} AS mi_rank",
    )

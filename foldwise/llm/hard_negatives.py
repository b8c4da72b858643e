"""Hard negative mining for contrastive training: find rows with a different label that score just below a positive.

Runs two exact vertical scans. The first finds each anchor's positives, each of which defines a score window. The
second finds the top-k rows with a different label in all of an anchor's windows at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.llm.vectors import is_valid_vector, infer_dimension
from foldwise.llm.vertical_scan import (
    HIGHEST_SCORE,
    LOWEST_SCORE,
    top_k_per_window,
    entry_limit,
)
from foldwise.runtime import reliable_checkpoint


def mine_hard_negatives(
    df: DataFrame,
    is_anchor: Column,
    n_positives: int = 5,
    n_negatives: int = 5,
    window_percent: tuple[int, int] = (80, 100),
) -> DataFrame:
    """Return training triples as ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``df`` has integer ``vec_id``, ``label`` and ``vector`` columns; scores are inner products with the anchor.
    An anchor's positives are the top ``n_positives`` other rows with the same label. Each positive is paired with
    up to ``n_negatives`` top rows with a different label whose score is within ``window_percent`` of its own, ranked
    from 1. A positive that scores below zero gets no negatives. Ties are broken by the smaller id.

    Rows are dropped if their id, label or vector is null, or if the vector is empty, differs from the most common
    dimension, or contains a null or an entry that could overflow a score. Duplicate ids are resolved by keeping
    the smallest label and vector. Other columns are ignored, and empty input produces no triples.
    """
    typed_df = df.select(
        F.col("vec_id").cast("long").alias("id"),
        F.col("label").cast("long").alias("label"),
        F.col("vector").cast("array<long>").alias("vector"),
        is_anchor.alias("is_anchor"),
    ).where("id IS NOT NULL AND label IS NOT NULL")
    dimension, n_rows = infer_dimension(typed_df, typed_df.vector)
    valid_df = typed_df.where(
        is_valid_vector(typed_df.vector, entry_limit(dimension))
        & (F.size("vector") == dimension)
    )
    anchors = (
        valid_df.where("is_anchor")
        .groupBy("id")
        .agg(F.min(F.struct("label", "vector")).alias("row"))
    )
    anchors = reliable_checkpoint(anchors.select("id", "row.*"))

    positive_queries = anchors.withColumn(
        "windows", F.array(F.array(F.lit(LOWEST_SCORE), F.lit(HIGHEST_SCORE)))
    )
    top_matches = top_k_per_window(
        positive_queries, valid_df, n_rows, dimension, n_positives, same_label=True
    )
    positives = reliable_checkpoint(
        top_matches.selectExpr(
            "query_id",
            "rank - 1 AS window_no",
            "id AS positive_id",
            "score AS positive_score",
        )
    )

    low, high = (
        F.col("positive_score").cast("decimal(20)") * percent / 100
        for percent in window_percent
    )
    window = F.struct(
        "window_no",
        F.array(F.ceil(low), F.floor(high)).cast("array<long>").alias("bounds"),
    )
    windows = positives.groupBy(positives.query_id.alias("id")).agg(
        F.sort_array(F.collect_list(window)).bounds.alias("windows")
    )
    negative_queries = reliable_checkpoint(anchors.join(windows, "id"))
    negatives = top_k_per_window(
        negative_queries, valid_df, n_rows, dimension, n_negatives, same_label=False
    )
    return negatives.join(positives, ["query_id", "window_no"]).selectExpr(
        "query_id AS anchor_id",
        "positive_id",
        "rank",
        "id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )

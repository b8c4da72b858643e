"""Tests that the vertical scan exactly matches brute-force pairwise scoring and reads fewer entries on skewed data."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from foldwise.llm.hard_negatives import mine_hard_negatives
from foldwise.llm.jobs import hard_negative_triples
from foldwise.llm.vertical_scan import HIGHEST_SCORE, LOWEST_SCORE, Segment
from tests.llm.texts import with_conflicting_columns
from tests.support import load, get_physical_plan

SCHEMA = "vec_id long, label int, vector array<long>"


def reference_triplets(rows: list[tuple], anchor_every: int) -> list[tuple]:
    triplets = []
    for anchor_id, anchor_label, anchor_vector in (
        row for row in rows if row[0] % anchor_every == 0
    ):
        ranked = sorted(
            (-int(np.dot(anchor_vector, vector)), vec_id, label == anchor_label)
            for vec_id, label, vector in rows
            if vec_id != anchor_id
        )
        for positive_score, positive_id in [
            (-negated_score, vec_id)
            for negated_score, vec_id, is_positive in ranked
            if is_positive
        ][:5]:
            negatives = [
                (vec_id, -negated_score)
                for negated_score, vec_id, is_positive in ranked
                if not is_positive
            ]
            negatives = [
                (vec_id, score)
                for vec_id, score in negatives
                if 80 * positive_score <= 100 * score <= 100 * positive_score
            ][:5]
            triplets += [
                (anchor_id, positive_id, rank, vec_id, positive_score, score)
                for rank, (vec_id, score) in enumerate(negatives, 1)
            ]
    return sorted(triplets)


@pytest.mark.parametrize(
    "tile_values", [2**21, 1500], ids=["one tile", "blocks by segments"]
)
def test_handles_ties_duplicates_and_invalid_rows(spark, monkeypatch, tile_values):
    monkeypatch.setattr("foldwise.llm.vertical_scan.TILE_VALUES", tile_values)
    rng = np.random.default_rng(0)
    vectors = rng.integers(-2, 3, (300, 20))
    vectors[100:200], vectors[3], vectors[295] = vectors[100], 0, -vectors[294]
    labels = [*rng.integers(0, 4, 294).tolist(), 7, 7, 0, 8, 0, 0]
    valid_rows = list(zip(range(300), labels, vectors.tolist()))
    edge_case_rows = [
        (None, 0, [2] * 20),
        (300, None, [2] * 20),
        (303, 0, None),
        (306, 0, []),
        (309, 0, [1, 2]),
    ]
    edge_case_rows += [
        (312, 0, [None] * 20),
        (315, 0, [-(2**63)] * 20),
        valid_rows[6],
        valid_rows[7],
        (9, 9, [2] * 20),
    ]
    df = with_conflicting_columns(
        spark.createDataFrame(valid_rows + edge_case_rows, SCHEMA),
        "id",
        "score",
        "rank",
        "windows",
        "tile",
    )
    triplets = mine_hard_negatives(df, F.col("vec_id") % 3 == 0)
    assert sorted(map(tuple, triplets.collect())) == reference_triplets(valid_rows, 3)
    assert not re.search("CartesianProduct|NestedLoopJoin", get_physical_plan(triplets))


def test_job_matches_reference_on_sample_embeddings(spark, sample_dir):
    table = load(sample_dir, "embeddings")
    vectors = np.floor(256 * np.stack(table.embedding).astype(float)).astype(int)
    expected = reference_triplets(list(zip(table.vec_id, table.label, vectors)), 20)
    assert (
        sorted(
            map(
                tuple,
                hard_negative_triples(spark, sample_dir, anchor_every=20).collect(),
            )
        )
        == expected
        != []
    )


def test_returns_empty_without_rows_or_anchors(spark):
    assert (
        mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).collect()
        == []
    )
    null_predicate = F.lit(None).cast("boolean")
    assert (
        mine_hard_negatives(
            spark.createDataFrame([(1, 0, [1])], SCHEMA), null_predicate
        ).collect()
        == []
    )


def test_scan_prunes_most_entries_on_skewed_vectors():
    rng = np.random.default_rng(0)
    vectors = (
        rng.normal(size=(5000, 96)) * rng.permutation(np.geomspace(10_000, 2, 96))
    ).astype(np.int64)
    segment = Segment(np.arange(5000), np.zeros(5000, int), vectors)
    scores = vectors @ vectors[0]
    ranked = np.argsort(-scores)
    score_ranges = np.array(
        [[LOWEST_SCORE, HIGHEST_SCORE], [0, scores[ranked[20]]], [1, 0]]
    )
    top_k = segment.best(vectors[0], np.ones(5000, bool), score_ranges, 5)
    assert (
        top_k[:, 1].tolist() == [*ranked[:5], *ranked[20:25]]
        and (top_k[:, 2] == scores[top_k[:, 1]]).all()
    )
    assert segment.n_entries_read < vectors.size / 3

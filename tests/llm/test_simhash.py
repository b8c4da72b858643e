"""SimHash fingerprints and near-duplicate groups match a brute-force, all-pairs reference implementation."""

from itertools import product

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from foldwise.llm import pigeonhole
from foldwise.llm.components import connected_components
from foldwise.llm.jobs import simhash_groups
from foldwise.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import get_physical_plan


def fingerprint_by_hand(text: str | None) -> int:
    words = [word.encode().lower() for word in split_words(text)]
    shingles = [
        b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_clusters(fingerprints: np.ndarray, max_distance: int) -> np.ndarray:
    """Return, for each fingerprint, the index of the first fingerprint in its cluster."""
    is_near = (
        np.bitwise_count((fingerprints[:, None] ^ fingerprints).view(np.uint64))
        <= max_distance
    )
    labels = np.arange(len(fingerprints))
    while not np.array_equal(
        labels, next_labels := np.where(is_near, labels, len(fingerprints)).min(axis=1)
    ):
        labels = next_labels
    return labels


def make_skewed_fingerprints() -> np.ndarray:
    """Generate uniformly random fingerprints, a dense cluster, a long chain, and many that share their low 32 bits."""
    rng = np.random.default_rng(0)

    def make_flip_masks(n_masks: int, n_bits: int, width: int = 64) -> np.ndarray:
        return np.array(
            [
                np.bitwise_or.reduce(1 << rng.choice(width, n_bits, replace=False))
                for _ in range(n_masks)
            ]
        )

    uniform = rng.integers(-(2**63), 2**63, 400)
    perturbed = [
        uniform[:100] ^ make_flip_masks(100, n_bits) for n_bits in (1, 3, 4, 5, 7)
    ]
    chain = uniform[0] ^ np.bitwise_xor.accumulate(make_flip_masks(60, 4))
    return np.unique(
        np.concatenate(
            [
                uniform,
                *perturbed,
                chain,
                uniform[1] ^ make_flip_masks(500, 4, width=30),
                uniform << 32,
                [0, -1],
            ]
        )
    )


@pytest.mark.parametrize(
    "max_distance, n_parts", [(4, 2), (4, 3), (4, 4), (0, 2), (7, 5)]
)
def test_pigeonhole_search_matches_brute_force_clusters(
    spark, monkeypatch, max_distance, n_parts
):
    monkeypatch.setattr(pigeonhole, "partition_count", lambda *_: n_parts)
    fingerprints = make_skewed_fingerprints()
    fingerprints_df = spark.createDataFrame(pa.table({"fingerprint": fingerprints}))
    edges = pigeonhole.find_near_duplicate_edges(
        fingerprints_df, max_distance, cell_rows=128
    ).toArrow()
    roots = dict(connected_components(spark.createDataFrame(edges)).collect())
    assert [roots.get(node, node) for node in fingerprints.tolist()] == fingerprints[
        reference_clusters(fingerprints, max_distance)
    ].tolist()
    assert len(edges) < 20 * len(fingerprints)


def test_thresholds_minimise_cost_under_pigeonhole_constraint():
    costs = np.random.default_rng(0).random((3, 6, 50)).cumsum(axis=1) ** 3
    valid_allocations = [
        units for units in product(range(6), repeat=3) if sum(units) == 5
    ]
    for i, thresholds in enumerate(pigeonhole.allocate_thresholds(costs).T):
        assert tuple(thresholds + 1) == min(
            valid_allocations, key=lambda units: costs[range(3), units, i].sum()
        )


def test_correlated_bits_are_grouped_in_least_probed_partition(spark):
    rng = np.random.default_rng(0)
    correlated_mask = sum(1 << bit for bit in range(0, 64, 4))
    fingerprints = (
        rng.integers(-(2**63), 2**63, 5000) & ~correlated_mask
        | rng.integers(0, 2, 5000) * correlated_mask
    )
    plan = pigeonhole.build_search_plan(
        spark.createDataFrame(pa.table({"fingerprint": fingerprints})),
        4,
        cell_rows=4096,
    )
    thresholds = plan.thresholds(fingerprints)
    assert sorted(plan.parts[0]) == list(range(0, 64, 4))
    assert (thresholds[0] == -1).mean() > 0.9 and (
        thresholds.sum(axis=0) == 4 - len(plan.parts) + 1
    ).all()


def test_bit_partition_count_decreases_as_corpus_grows():
    assert [pigeonhole.partition_count(10**power, 12, 4) for power in (5, 8, 11)] == [
        4,
        3,
        2,
    ]


def test_connected_components_of_path_and_star_graphs_across_partitions(spark):
    path = np.random.default_rng(0).permutation(2000)
    edges = pa.table(
        {
            "a": [*path[1:], *range(5000, 8000), 9000],
            "b": [*path[:-1], *[8000] * 3000, 9000],
        }
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        roots = dict(connected_components(spark.createDataFrame(edges)).collect())
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert roots == dict.fromkeys(range(1, 2000), 0) | dict.fromkeys(
        range(5001, 8001), 5000
    )


def test_groups_match_reference_for_edge_cases_and_near_duplicates(spark, as_folder):
    texts = [
        *EDGE_CASE_TEXTS,
        "TWO\twords",
        *(
            f"{generate_text(7, 1500)} {generate_text(seed, seed)}"
            for seed in range(40)
        ),
    ]
    fingerprints = np.array(list(map(fingerprint_by_hand, texts)), np.uint64)
    rows = collect_sorted_by_id(
        simhash_groups(
            spark,
            as_folder(
                documents=with_conflicting_columns(
                    documents(spark, texts), "fingerprint"
                )
            ),
        )
    )
    assert [row.fingerprint for row in rows] == [
        f"{fingerprint:016x}" for fingerprint in fingerprints
    ]
    assert [row.component_id for row in rows] == reference_clusters(
        fingerprints, 4
    ).tolist()
    assert len({row.component_id for row in rows}) < len(set(fingerprints)) - 10


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text_a, text_b, text_c = (generate_text(seed, 50) for seed in range(3))
    texts = [
        text_a,
        text_a.replace("a", "A"),
        text_a,
        text_a,
        text_b,
        text_c,
        None,
        " ",
    ]
    docs = documents(spark, texts, ids=[5, 3, 3, None, 5, None, 8, 9])
    docs = with_conflicting_columns(docs.union(docs), "identity", "copy_no")
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    actual = [
        (row.doc_id, row.text and row.text.lower())
        for row in collect_sorted_by_id(deduplicated)
    ]
    assert actual == [(3, text_a), (5, text_b), (8, None), (None, text_c)]


def test_exact_duplicates_are_pruned_before_shuffle(spark):
    docs = spark.range(0, 3000, 1, 6).selectExpr(
        "IF(id % 3 = 0, NULL, 7L) AS doc_id", "string(id % 3 = 0) AS text"
    )
    deduplicated = drop_near_duplicates(docs)
    assert "row_number(), 1, Partial" in get_physical_plan(deduplicated)
    assert collect_sorted_by_id(deduplicated) == [(7, "false"), (None, "true")]


def test_empty_input(no_docs):
    assert find_near_duplicate_groups(no_docs).collect() == []

"""Test that per-task histograms match a naive tree traversal and stay within compute and memory bounds."""

import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from foldwise.learning import groves, growth
from foldwise.learning.fits import FitSpec
from foldwise.learning.groves import (
    BinnedRows,
    TreeGroup,
    TrainingBatch,
    TreeParams,
    SplitSearch,
)
from foldwise.learning.trees import Boosting, Forest
from foldwise.operators.sums import sparse, sum_sparse_vectors

CRITERION = Boosting(min_leaf_rows=2)._criterion()


def make_training_batch(n_rows: int) -> TrainingBatch:
    rng = np.random.default_rng(0)
    bins = np.array(
        [rng.integers(0, n_bins, n_rows) for n_bins in (32, 32, 3, 32, 1, 17)], np.uint8
    )
    labels = (rng.random(n_rows) < 0.1 + 0.7 * (bins[0] > 28)).astype(np.int8)
    row_stats = CRITERION.figures(labels, rng.normal(size=n_rows))
    return TrainingBatch(
        BinnedRows.of(bins), rng.integers(0, 2**32, n_rows, np.uint32) | 1, row_stats
    )


def reference_histograms(
    search: SplitSearch, tree_group: TreeGroup, batch: TrainingBatch
) -> np.ndarray:
    bins, n_nodes = batch.rows.bins, len(search.trees)
    nodes, rows = (
        batch.keys * search.multipliers <= int(search.shape.subsample * (2**32 - 1))
    ).nonzero()
    for level in tree_group.nodes():
        is_open = level["is_open"].ravel()
        branches = 2 * nodes + (
            bins[level["column"][nodes], rows] > level["cut"][nodes]
        )
        nodes = (is_open.cumsum() - 1)[branches[is_open[branches]]]
        rows = rows[is_open[branches]]
    histograms = np.zeros(
        (len(search.candidates), n_nodes, search.shape.n_bins), complex
    )
    for histogram, features in zip(histograms, search.candidates):
        np.add.at(
            histogram,
            (nodes, bins[features[search.trees[nodes]], rows]),
            batch.figures[rows],
        )
    return np.r_[histograms.ravel(), np.bincount(nodes, minlength=n_nodes)]


@pytest.mark.parametrize(
    ("n_rows", "subsample"), [(501, 0.8), (30_001, 0.8), (30_001, 0.3), (30_001, 1)]
)
def test_histograms_match_reference_at_every_level(n_rows, subsample):
    batch = make_training_batch(n_rows)
    tree_group = TreeGroup(5, 1)
    while not tree_group.is_finished:
        search = SplitSearch(
            tree_group.frontier(), TreeParams(12, 32, 6, 4, subsample), CRITERION
        )
        search.add(histograms := search.empty_sums(), tree_group, batch)
        np.testing.assert_array_equal(
            histograms, reference_histograms(search, tree_group, batch)
        )
        tree_group = tree_group._replace(
            levels=(*tree_group.levels, search.next_level(histograms))
        )


def test_root_histograms_scatter_fewer_values_than_trees_times_rows(monkeypatch):
    batch = make_training_batch(50_000)
    tree_group = TreeGroup(20, 1)
    scatter_sizes = []

    class NumpySpy:
        def __getattr__(self, name: str):
            return self if name == "add" else getattr(np, name)

        def at(
            self, target: np.ndarray, indices: np.ndarray, values: np.ndarray
        ) -> None:
            scatter_sizes.append(len(indices))
            np.add.at(target, indices, values)

    monkeypatch.setattr(groves, "np", NumpySpy())
    search = SplitSearch(tree_group.frontier(), TreeParams(4, 32, 6, 6, 0.8), CRITERION)
    search.add(search.empty_sums(), tree_group, batch)
    assert 0 < sum(scatter_sizes) < 20 * 50_000


@pytest.mark.parametrize(
    "value", [0, 1j, 3 + 200j, 70_000 + 0j, -2 + 1j, 0.25 + 1j, 2**40 + 0j]
)
def test_sparse_encoding_is_compact_and_lossless(value):
    sums = np.zeros(100_001, complex)
    sums[::50] = value
    assert len(sparse(sums)) < sums.nbytes / 30
    np.testing.assert_array_equal(
        sum_sparse_vectors(pa.table({"vector": [sparse(sums)] * 3})), 3 * sums
    )


def test_task_streams_blocks_one_key_at_a_time(monkeypatch):
    monkeypatch.setattr(growth, "BATCH_BYTES", 1)
    batch, keys_read = make_training_batch(100), []
    block = growth._ViewBlock(
        np.arange(100),
        np.ones(100, np.int8),
        batch.keys,
        batch.rows.bins,
        {0: np.zeros(100)},
    )
    tasks = growth._WorkerTasks(
        {0: growth._FitConfig(TreeParams(2, 32, 6, 3, 1), CRITERION, list(range(6)))},
        True,
    )
    payload = growth._PassPayload(
        None,
        {},
        {growth._TreeGroupRef(key, 0, 0): TreeGroup(1, 1) for key in range(20)},
    )
    blocks = (
        keys_read.append(key) or (key, None, 0, block.packed())
        for key in range(20)
        for _ in range(2)
    )
    results = growth._to_records(
        tasks.add_up(growth._to_record_batches(blocks), payload)
    )
    assert next(results)[1] == 0 and keys_read == [0, 0, 1]
    assert [key for _, key, _, _ in results if key is not None] == list(range(1, 20))


@pytest.fixture
def numpy_calls(monkeypatch) -> Counter:
    """Count NumPy attribute lookups made by the ``groves`` module."""
    calls = Counter()

    class NumpySpy:
        def __getattr__(self, name: str):
            calls[name] += 1
            return getattr(np, name)

    monkeypatch.setattr(groves, "np", NumpySpy())
    return calls


def grow_levels(
    tree_group: TreeGroup, batch: TrainingBatch, n_levels: int = 1
) -> TreeGroup:
    for _ in range(n_levels):
        search = SplitSearch(
            tree_group.frontier(), TreeParams(12, 32, 6, 6, 0.8), CRITERION
        )
        search.add(histograms := search.empty_sums(), tree_group, batch)
        tree_group = tree_group._replace(
            levels=(*tree_group.levels, search.next_level(histograms))
        )
    return tree_group


def test_scatter_adds_are_batched_across_trees_below_root_level(numpy_calls):
    batch = make_training_batch(50_000)
    tree_group = grow_levels(TreeGroup(20, 1), batch)
    numpy_calls.clear()
    grow_levels(tree_group, batch)
    assert 0 < numpy_calls["add"] < tree_group.n_trees


def test_wide_levels_avoid_per_node_row_counting(numpy_calls):
    batch = make_training_batch(50_000)
    tree_group = grow_levels(TreeGroup(2, 1), batch, 4)
    for _ in range(3):
        numpy_calls.clear()
        tree_group = grow_levels(tree_group, batch)
        assert numpy_calls["count_nonzero"] <= 2 * tree_group.n_trees


def test_routing_does_not_retain_node_membership_bitsets():
    batch = make_training_batch(200_000)
    routing_table = groves._RoutingTable(
        grow_levels(TreeGroup(1, 1), batch, 7), batch.rows
    )
    tracemalloc.start()
    routing_table.ways(np.arange(1), 200_000)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 2 * 64 * batch.rows.above[0].nbytes


def test_forest_histograms_use_single_precision_when_exact(monkeypatch):
    criterion = (
        Forest().recipe(FitSpec("x", None, tuple("abcdef")), 60_000, 6_000).criterion
    )
    source = make_training_batch(30_000)
    tree_group = TreeGroup(3, 1)
    batch = TrainingBatch(
        source.rows,
        source.keys,
        criterion.figures((source.figures.real > 0).astype(np.int8), None),
    )
    while not tree_group.is_finished:
        search = SplitSearch(
            tree_group.frontier(), TreeParams(10, 32, 6, 3, 0.6), criterion
        )
        histograms = []
        for max_rows in (60_000, 59_999):
            monkeypatch.setattr(groves, "MOST_SINGLE_ROWS", max_rows)
            histograms.append(search.empty_sums([batch, batch]))
            search.add(histograms[-1], tree_group, batch)
        single, double = histograms
        assert 2 * single.nbytes == double.nbytes and search.next_level(
            single
        ) == search.next_level(double)
        expected = reference_histograms(search, tree_group, batch)
        n_nodes = len(search.trees)
        decoded = sum_sparse_vectors(pa.table({"vector": [sparse(single)]}))
        np.testing.assert_array_equal(decoded[:-n_nodes], expected[:-n_nodes])
        tree_group = tree_group._replace(
            levels=(*tree_group.levels, search.next_level(single))
        )


def test_deep_level_traversal_processes_rows_in_chunks():
    batch = make_training_batch(200_000)
    tree_indices = np.arange(1)
    row_indices = np.arange(200_000)
    routing_table = groves._RoutingTable(
        grow_levels(TreeGroup(1, 1), batch, 10), batch.rows
    )
    expected = routing_table.tops[-1][0][routing_table.ways(tree_indices, 200_000)[0]]
    start_nodes = expected.copy()
    tracemalloc.start()
    nodes = routing_table._descend(start_nodes, row_indices, 3)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    for _ in range(3):
        goes_right = (
            batch.rows.bins[routing_table.inputs[expected], row_indices]
            > routing_table.cuts[expected]
        )
        expected = routing_table.ahead[expected, goes_right.astype(int)]
    np.testing.assert_array_equal(nodes, expected)
    assert peak < nodes.nbytes / 2

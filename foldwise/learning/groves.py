"""Task-side tree training: route rows to nodes, build per-bin histograms and find the best splits.

A split criterion sums two statistics per row, a target and a size (weight). They are stored as the real and imaginary
parts of one complex number, so a single scatter-add accumulates both. Near the root, a node's rows are a bitset that a
split partitions with one AND. At deeper levels, where there are many nodes, rows are routed by per-row lookups.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property
from itertools import batched, count, pairwise
from math import prod
from typing import NamedTuple, Protocol

import numpy as np

# Rows whose bin exceeds ``cut`` go to the right branch; a node with zero ``gain`` sends all rows left.
# A branch that is not open is a leaf.
NODE_DTYPE = np.dtype(
    [
        ("column", "<u2"),
        ("cut", "u1"),
        ("is_open", "?", 2),
        ("value", "<f4", 2),
        ("gain", "<f4"),
    ]
)

# Each level draws from its own range of the tree group's random stream.
RANDOM_DRAWS_PER_LEVEL = 2**32
# Number of levels routed with bitsets. A row's path through them fits in a byte, with one bit to spare.
TOP_LEVELS = 7
# Below the top levels, rows that need no further routing are filtered out at this interval, if there are enough.
LEVEL_STRIDE = 3
# Rows are routed through the deeper levels in chunks, so their node indices stay in the CPU cache.
ROWS_PER_CHUNK = 2**14
# Approximate number of (tree, row) pairs per batch of trees, sized to stay in the CPU cache.
TREE_ROW_PAIRS_PER_BATCH = 2**17
# Minimum rows for a shallow tree to build a joint histogram over several features, and minimum rows per cell.
MIN_JOINT_ROWS = 4_000
ROWS_PER_CELL = 2
# If a joint histogram fits the nodes of this many trees, it spans trees instead, taken from batches of bounded size.
MIN_JOINT_TREES = 2
MANY_TREES_THRESHOLD = 48
# In that case, low-cardinality features are bundled, up to this many bin combinations per bundle.
BUNDLE_CELLS = 32
# Filtering pays off only if it keeps at most this fraction of rows. What to skip is estimated from a small sample.
MAX_SELECTED_FRACTION = 0.6
PROBE_SAMPLE_ROWS = 500
NODES_PER_BATCH = 256
# Up to this many slots, one comparison per slot is faster than a single bincount.
MAX_COMPARED_SLOTS = 8
# Maximum number of rows that single precision can count exactly.
MOST_SINGLE_ROWS = 2**24


class SplitCriterion(Protocol):
    """Per-row statistics and split scoring for one type of tree."""

    least_gain: float

    @property
    def counts_rows(self) -> bool:
        """Whether ``least_size`` needs per-node row counts. If not, the counts are left at 0."""

    def figures(self, labels: np.ndarray, margins: np.ndarray | None) -> np.ndarray:
        """Return each row's target and size. Their sums must be exact, so that summation order does not matter.

        Single precision is only allowed for statistics that are 0 or 1.
        """

    def quality(self, target_sum: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Return a node's score. A split's gain is the sum of its children's scores minus the parent's."""

    def value(self, target_sum: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Return the value that a leaf adds to the margins of its rows."""

    def least_size(self, size: np.ndarray, n_rows: np.ndarray) -> np.ndarray:
        """Return the minimum size required of each child of a split."""

    def may_split(self, target_sum: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Return whether a branch can be split further."""


class TreeParams(NamedTuple):
    """Tree hyperparameters: maximum depth, bin and feature counts, candidates per split and row subsampling rate."""

    max_depth: int
    n_bins: int
    n_inputs: int
    n_candidates: int
    subsample: float


class BinnedRows(NamedTuple):
    """Binned rows, stored as one byte per value and as a bitset of the rows ``above`` each cut of each column.

    For each feature, ``columns`` gives its column, ``widths`` its bin count and ``first_cuts`` its first bitset.
    """

    bins: np.ndarray
    above: np.ndarray
    columns: np.ndarray
    widths: np.ndarray
    first_cuts: np.ndarray

    @classmethod
    def of(cls, bins: np.ndarray) -> BinnedRows:
        """Build from a bin matrix, using every column as a feature."""
        bins, widths = (
            np.ascontiguousarray(bins),
            bins.max(1, initial=0).astype(int) + 1,
        )
        above = [
            np.packbits(column > np.arange(n, dtype=np.uint8)[:, None], axis=1)
            for column, n in zip(bins, widths)
        ]
        return cls(
            bins,
            np.concatenate(above),
            np.arange(len(bins)),
            widths,
            widths.cumsum() - widths,
        )

    @property
    def n_rows(self) -> int:
        """Number of rows."""
        return self.bins.shape[1]

    def only(self, inputs: list[int]) -> BinnedRows:
        """Select a subset of the features without copying row data."""
        return BinnedRows(
            self.bins,
            self.above,
            self.columns[inputs],
            self.widths[inputs],
            self.first_cuts[inputs],
        )


def _iter_tree_batches(trees: np.ndarray, n_rows: int) -> Iterator[np.ndarray]:
    batch_size = max(TREE_ROW_PAIRS_PER_BATCH // max(n_rows, 1), 1)
    return (
        trees[start : start + batch_size]
        for start in range(0, len(trees) if n_rows else 0, batch_size)
    )


def _take_unchecked(values: np.ndarray, nos: np.ndarray) -> np.ndarray:
    """Return ``values.take(nos)`` for indices known to be in range. Bounds checking would double the run time."""
    return values.take(nos.astype(int, copy=False), mode="wrap")


def _strided_sample(values: np.ndarray) -> np.ndarray:
    return values[:: 1 + len(values) // PROBE_SAMPLE_ROWS]


def _is_dense_selection(mask: np.ndarray) -> bool:
    return np.count_nonzero(mask) > MAX_SELECTED_FRACTION * len(mask)


def _concat_parts(parts: list[np.ndarray]) -> np.ndarray:
    return np.concatenate(parts) if len(parts) > 1 else parts[0]


class Frontier(NamedTuple):
    """State needed to choose a tree group's next splits: its seed, depth and number of open nodes per tree."""

    seed: int
    depth: int
    n_open: np.ndarray


class TreeGroup(NamedTuple):
    """Trees trained together. Each level has one ``NODE_DTYPE`` record per open branch of the level above, in order."""

    n_trees: int
    seed: int
    levels: tuple[bytes, ...] = ()

    @property
    def is_finished(self) -> bool:
        """Whether every branch ends in a leaf."""
        return (
            bool(self.levels)
            and not np.frombuffer(self.levels[-1], NODE_DTYPE)["is_open"].any()
        )

    def nodes(self) -> Iterator[np.ndarray]:
        """Iterate over the node arrays, one per level."""
        return (np.frombuffer(level, NODE_DTYPE) for level in self.levels)

    def owners(self) -> list[np.ndarray]:
        """Return the tree index of each node, for every existing level and the next one."""
        trees = [np.arange(self.n_trees)]
        for level in self.nodes():
            trees.append(trees[-1][level["is_open"].nonzero()[0]])
        return trees

    def n_leaves(self) -> np.ndarray:
        """Return the number of leaves in each tree."""
        splits = (
            trees[level["gain"] > 0]
            for level, trees in zip(self.nodes(), self.owners())
        )
        return 1 + np.bincount(np.concatenate(list(splits)), minlength=self.n_trees)

    def frontier(self) -> Frontier:
        """Return the frontier from which the next level is grown."""
        return Frontier(
            self.seed,
            len(self.levels),
            np.bincount(self.owners()[-1], minlength=self.n_trees),
        )

    def margins(self, rows: BinnedRows, trees: slice = slice(None)) -> np.ndarray:
        """Return each row's sum of leaf values over ``trees``."""
        routing = _RoutingTable(self, rows)
        margins = np.zeros(rows.n_rows)
        for tree_batch in _iter_tree_batches(
            np.arange(self.n_trees)[trees], rows.n_rows
        ):
            for values in routing.leaf_values(tree_batch):
                margins += values
        return margins


class _RoutingTable:
    """A tree group flattened into arrays for routing ``rows``, at a cost that depends on depth but not on width.

    Existing nodes are indexed first, then the next level's open nodes from ``first_open``, then the leaves from
    ``first_leaf``. Rows stop at open nodes and leaves. ``tops`` maps paths to node indices for each top level and tree.
    """

    def __init__(self, tree_group: TreeGroup, rows: BinnedRows) -> None:
        nodes = np.frombuffer(b"".join(tree_group.levels), NODE_DTYPE)
        is_open = nodes["is_open"].ravel()
        self.rows = rows
        n_entries = tree_group.n_trees + len(is_open)
        self.level_starts = (
            np.cumsum([0, *map(len, tree_group.levels)]) // NODE_DTYPE.itemsize
        )
        self.first_open = len(nodes)
        self.first_leaf = tree_group.n_trees + np.count_nonzero(is_open)
        self.inputs = np.zeros(n_entries, int)
        self.cuts = np.zeros(n_entries, np.uint8)
        self.inputs[: len(nodes)], self.cuts[: len(nodes)] = (
            nodes["column"],
            nodes["cut"],
        )
        self.first_bins = (rows.columns * rows.n_rows).take(self.inputs)
        self.bit_sets = rows.first_cuts[self.inputs] + np.minimum(
            self.cuts, rows.widths[self.inputs] - 1
        )
        self.values = np.concatenate(
            [np.zeros(self.first_leaf), nodes["value"].ravel()[~is_open]]
        )
        self.ahead = np.arange(n_entries).repeat(2).reshape(-1, 2)
        self.ahead.ravel()[(~is_open).argsort(kind="stable")] = np.arange(
            tree_group.n_trees, n_entries
        )
        self.tops = [np.arange(tree_group.n_trees)[:, None]]
        for _ in tree_group.levels[:TOP_LEVELS]:
            self.tops.append(
                self.ahead[self.tops[-1]].swapaxes(1, 2).reshape(tree_group.n_trees, -1)
            )
        self.strides = [
            len(levels)
            for levels in batched(tree_group.levels[TOP_LEVELS:], LEVEL_STRIDE)
        ]

    @cached_property
    def leads_on(self) -> np.ndarray:
        """Mask of the nodes from which an open node is reachable."""
        reaches_open = np.arange(len(self.ahead)) < self.first_leaf
        for end, start in pairwise(self.level_starts[::-1]):
            reaches_open[start:end] = reaches_open.take(
                self.ahead[start:end, 0]
            ) | reaches_open.take(self.ahead[start:end, 1])
        return reaches_open

    def ways(self, trees: np.ndarray, n_rows: int) -> np.ndarray:
        """Return the paths of the first ``n_rows`` through each tree's top levels: one bit per level, 1 for right."""
        rows = self.rows
        paths = np.zeros((len(trees), n_rows), np.uint8)
        decisions = []
        for level_nodes in self.tops[:-1]:
            goes_right = rows.above[
                self.bit_sets.take(level_nodes[trees].T), : -(-n_rows // 8)
            ]
            # Each earlier decision selects half of the paths, until every row is left with the result for its own node.
            for decision in reversed(decisions):
                goes_right, other_half = goes_right.reshape(2, -1, *decision.shape)
                other_half ^= goes_right
                other_half &= decision
                goes_right ^= other_half
            decisions.append(goes_right[0].copy())
        for decision in reversed(decisions):
            paths += paths
            paths += np.unpackbits(decision, axis=1, count=n_rows)
        return paths

    def _descend(
        self, node_indices: np.ndarray, row_indices: np.ndarray, n_levels: int
    ) -> np.ndarray:
        """Advance the rows' ``node_indices`` by ``n_levels``, in place."""
        for start in range(0, len(node_indices), ROWS_PER_CHUNK):
            chunk_nodes, chunk_rows = (
                node_indices[(chunk := slice(start, start + ROWS_PER_CHUNK))],
                row_indices[chunk],
            )
            for _ in range(n_levels):
                offsets = _take_unchecked(self.first_bins, chunk_nodes)
                offsets += chunk_rows
                branches = (
                    (
                        _take_unchecked(self.rows.bins, offsets)
                        > _take_unchecked(self.cuts, chunk_nodes)
                    )
                    .view(np.uint8)
                    .astype(int)
                )
                branches += chunk_nodes
                branches += chunk_nodes
                chunk_nodes = _take_unchecked(self.ahead, branches)
            node_indices[chunk] = chunk_nodes
        return node_indices

    def open_nodes(
        self, trees: np.ndarray, is_sampled: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return paired node and row indices for each tree's sampled rows that reach an open node."""
        sampled_rows = [mask.nonzero()[0] for mask in is_sampled]
        paths = self.ways(trees, is_sampled.shape[1])
        node_indices = _concat_parts(
            [
                _take_unchecked(top_nodes, _take_unchecked(tree_paths, indices))
                for top_nodes, tree_paths, indices in zip(
                    self.tops[-1][trees], paths, sampled_rows
                )
            ]
        )
        row_indices = _concat_parts(sampled_rows)
        for n_levels in self.strides:
            if not _is_dense_selection(
                self.leads_on.take(_strided_sample(node_indices))
            ):
                active = np.flatnonzero(_take_unchecked(self.leads_on, node_indices))
                node_indices = _take_unchecked(node_indices, active)
                row_indices = _take_unchecked(row_indices, active)
            self._descend(node_indices, row_indices, n_levels)
        if not (is_open := node_indices < self.first_leaf).all():
            active = np.flatnonzero(is_open)
            node_indices = _take_unchecked(node_indices, active)
            row_indices = _take_unchecked(row_indices, active)
        node_indices -= self.first_open
        return node_indices, row_indices

    def leaf_values(self, trees: np.ndarray) -> Iterable[np.ndarray]:
        """Return every row's leaf value, as one array per tree."""
        top_nodes = self.tops[-1][trees]
        paths = self.ways(trees, self.rows.n_rows)
        if not self.strides:
            return map(_take_unchecked, self.values[top_nodes], paths)
        node_indices = _concat_parts(list(map(_take_unchecked, top_nodes, paths)))
        row_indices = _concat_parts([np.arange(paths.shape[1])] * len(trees))
        for n_levels in self.strides:
            if _is_dense_selection(_strided_sample(node_indices) < self.first_open):
                self._descend(node_indices, row_indices, n_levels)
            else:
                active = np.flatnonzero(node_indices < self.first_open)
                node_indices[active] = self._descend(
                    _take_unchecked(node_indices, active),
                    _take_unchecked(row_indices, active),
                    n_levels,
                )
        return (
            _take_unchecked(self.values, leaves)
            for leaves in node_indices.reshape(paths.shape)
        )


def _joint_groups(widths: list[int], max_cells: int) -> list[list[int]]:
    """Bin-pack the indices of ``widths`` into groups whose products fit ``max_cells``, widest last in each group."""
    groups = []
    for position in sorted(range(len(widths)), key=lambda position: -widths[position]):
        eligible = (
            candidate
            for candidate in groups
            if prod(widths[i] for i in candidate) * widths[position] <= max_cells
        )
        if (group := min(eligible, key=len, default=None)) is None:
            groups.append(group := [])
        group.insert(0, position)
    return groups


def _count_rows_per_slot(slots: np.ndarray, n_slots: int) -> np.ndarray:
    """Count the rows in each of the first ``n_slots`` slots."""
    if n_slots > MAX_COMPARED_SLOTS:
        return np.bincount(slots, minlength=n_slots)[:n_slots]
    return np.array([np.count_nonzero(slots == slot) for slot in range(n_slots)])


class _FeatureBundle(NamedTuple):
    """Features whose bins are encoded as one cell index per row. Each covers ``spans`` bins starting at ``lowest``."""

    inputs: list[int]
    lowest: list[int]
    spans: list[int]
    cells: np.ndarray

    def by_input(self, sums: np.ndarray) -> Iterator[tuple[int, slice, np.ndarray]]:
        """Marginalise sums by node and cell, yielding each feature, its bin range and its sums by node and bin."""
        for i, (feature, min_bin, span) in enumerate(
            zip(self.inputs, self.lowest, self.spans)
        ):
            by_bin = sums.reshape(len(sums), prod(self.spans[:i]), span, -1).sum((1, 3))
            yield feature, slice(min_bin, min_bin + span), by_bin


class TrainingBatch:
    """Training data for one fit in one pass: the leading ``rows``, with their sampling ``keys`` and statistics."""

    def __init__(
        self, rows: BinnedRows, keys: np.ndarray, row_stats: np.ndarray
    ) -> None:
        self.rows, self.keys = rows, keys
        self.figures = (
            row_stats if len(keys) <= MOST_SINGLE_ROWS else row_stats.astype(complex)
        )

    @cached_property
    def _bins(self) -> np.ndarray:
        return self.rows.bins[self.rows.columns, : len(self.keys)].astype(np.uint16)

    @cached_property
    def _totals(self) -> dict[int, np.ndarray]:
        return dict(
            self._joint_sums(
                np.arange(len(self.rows.columns)), np.zeros(len(self.keys), np.uint8), 1
            )
        )

    @cached_property
    def bundles(self) -> list[_FeatureBundle]:
        """Bundles covering all features. Low-cardinality features are combined; the rest get one bundle each."""
        min_bins, bundles = self._bins.min(1).tolist(), []
        spans = (self.rows.widths - min_bins).tolist()
        for features in _joint_groups(spans, BUNDLE_CELLS):
            cells = 0
            for feature in features:
                cells = cells * spans[feature] + (
                    self._bins[feature] - min_bins[feature]
                )
            bundles.append(
                _FeatureBundle(
                    features,
                    [min_bins[i] for i in features],
                    [spans[i] for i in features],
                    cells,
                )
            )
        return bundles

    def trees_per_table(self, n_slots: int, n_cells: int) -> int:
        """Return how many trees with ``n_slots`` each fit in one joint histogram over ``n_cells`` feature cells."""
        max_cells = min(len(self.keys) // ROWS_PER_CELL, 2**16)
        return next(
            n_trees
            for n_trees in count()
            if n_cells * n_slots ** (n_trees + 1) > max_cells
        )

    def sums_by_tree(
        self, bundle: _FeatureBundle, slots: list[np.ndarray], n_slots: int
    ) -> Iterator[np.ndarray]:
        """Yield sums by slot and bundle cell for each tree's ``slots``. One scatter-add covers several trees."""
        n_cells = prod(bundle.spans)
        n_histograms = -(-len(slots) // max(self.trees_per_table(n_slots, n_cells), 1))
        for start, end in pairwise(
            len(slots) * i // n_histograms for i in range(n_histograms + 1)
        ):
            cells = slots[start].copy()
            for tree_slots in slots[start + 1 : end]:
                cells *= n_slots
                cells += tree_slots
            cells *= n_cells
            cells += bundle.cells
            histogram = np.zeros(n_slots ** (end - start) * n_cells, self.figures.dtype)
            np.add.at(histogram, cells, self.figures)
            for _ in range(start, end):
                histogram = histogram.reshape(n_slots, -1, n_cells)
                yield histogram.sum(1)
                histogram = histogram.sum(0)

    def _joint_sums(
        self,
        inputs: np.ndarray,
        slots: np.ndarray,
        n_slots: int,
        row_indices: np.ndarray | None = None,
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Build a joint histogram per feature group with one scatter-add, and yield each feature's marginal sums."""
        widths = self.rows.widths[inputs].tolist()
        slots = slots.astype(np.uint16)
        row_stats = (
            self.figures
            if row_indices is None
            else _take_unchecked(self.figures, row_indices)
        )
        for group in _joint_groups(
            widths, min(len(row_stats) // ROWS_PER_CELL, 2**16) // n_slots
        ):
            cells = slots
            for position in group:
                cells = cells * widths[position]
                cells += self._bins[inputs[position]]
            histogram = np.zeros(
                (n_slots, prod(widths[position] for position in group)),
                self.figures.dtype,
            )
            np.add.at(
                histogram.ravel(),
                (
                    cells
                    if row_indices is None
                    else _take_unchecked(cells, row_indices)
                ).astype(int),
                row_stats,
            )
            for position in group[:-1]:
                histogram = histogram.reshape(n_slots, widths[position], -1)
                yield position, histogram.sum(2)
                histogram = histogram.sum(1)
            yield group[-1], histogram

    def sums(
        self, inputs: np.ndarray, slots: np.ndarray, n_slots: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each position in ``inputs`` with that feature's sums by slot and bin.

        A slot with roughly half the rows or more is skipped and derived by subtracting the others from the totals.
        """
        largest_slot = int(np.bincount(_strided_sample(slots)).argmax())
        if _is_dense_selection(in_other_slot := slots != largest_slot):
            yield from self._joint_sums(inputs, slots, n_slots)
            return
        for position, histogram in self._joint_sums(
            inputs, slots, n_slots, np.flatnonzero(in_other_slot)
        ):
            histogram[largest_slot] = self._totals[inputs[position]][0] - histogram.sum(
                0
            )
            yield position, histogram


class SplitSearch:
    """Histogram-based split search for a tree group's next level.

    Each tree samples rows by key and resamples its candidate features at every level. Both are determined by the
    group's seed and the tree's index, so all tasks and retries agree, and adding trees does not change earlier ones.
    """

    def __init__(
        self, frontier: Frontier, params: TreeParams, criterion: SplitCriterion
    ) -> None:
        seed, self.depth, n_open = frontier
        self.shape = params
        self.criterion = criterion
        n_trees = len(n_open)
        rng = np.random.PCG64(seed)
        self.multipliers = rng.random_raw(n_trees)[:, None].astype(np.uint32) | 1
        rng.advance((self.depth + 1) * RANDOM_DRAWS_PER_LEVEL - n_trees)
        self.candidates = (
            rng.random_raw((n_trees, params.n_inputs))
            .argsort(1)
            .T[: params.n_candidates]
        )
        self.trees = np.arange(n_trees).repeat(n_open)
        self.growing = np.flatnonzero(n_open)

    def empty_sums(self, batches: Sequence[TrainingBatch] = ()) -> np.ndarray:
        """Return a zeroed buffer with an entry per candidate, open node and bin, followed by a row count per node.

        Uses single precision if it can represent the sums over all ``batches`` exactly.
        """
        fits_single_precision = (
            0 < sum(len(batch.keys) for batch in batches) <= MOST_SINGLE_ROWS
        )
        dtype = batches[0].figures.dtype if fits_single_precision else complex
        return np.zeros(
            (len(self.candidates) * self.shape.n_bins + 1) * len(self.trees), dtype
        )

    def add(
        self, sums: np.ndarray, tree_group: TreeGroup, batch: TrainingBatch
    ) -> None:
        """Accumulate the rows of ``batch`` into the ``sums`` of the tree group's open nodes."""
        n_nodes = len(self.trees)
        histograms = sums[:-n_nodes].reshape(len(self.candidates), n_nodes, -1)
        routing = _RoutingTable(tree_group, batch.rows)
        if (
            not routing.strides
            and batch.trees_per_table(2**self.depth + 1, self.shape.n_bins)
            >= MIN_JOINT_TREES
        ):
            for trees in np.array_split(
                self.growing, -(-len(self.growing) // MANY_TREES_THRESHOLD)
            ):
                self._add_by_input(histograms, sums[-n_nodes:], routing, batch, trees)
            return
        accumulate = (
            self._add_by_node
            if routing.strides or len(batch.keys) < MIN_JOINT_ROWS
            else self._add_by_way
        )
        for trees in _iter_tree_batches(self.growing, len(batch.keys)):
            accumulate(histograms, sums[-n_nodes:], routing, batch, trees)

    def _drawn(self, batch: TrainingBatch, trees: np.ndarray) -> np.ndarray:
        return batch.keys * self.multipliers[trees] <= int(
            self.shape.subsample * (2**32 - 1)
        )

    def _slots(
        self, routing: _RoutingTable, batch: TrainingBatch, trees: np.ndarray
    ) -> np.ndarray:
        """Return each row's histogram slot per tree. There is one slot per path and a final one for unsampled rows."""
        unsampled_slots = (~self._drawn(batch, trees)).view(np.uint8) * 2**self.depth
        return np.maximum(routing.ways(trees, len(batch.keys)), unsampled_slots)

    def _add_by_input(
        self,
        sums: np.ndarray,
        row_counts: np.ndarray,
        routing: _RoutingTable,
        batch: TrainingBatch,
        trees: np.ndarray,
    ) -> None:
        """Accumulate each feature's histograms for several trees at once. Used near the root, where slots are few."""
        n_slots = 2**self.depth + 1
        tree_batches = _iter_tree_batches(trees, len(batch.keys))
        slots = [
            tree_slots
            for tree_batch in tree_batches
            for tree_slots in self._slots(routing, batch, tree_batch).astype(np.uint16)
        ]
        tree_indices, paths = (routing.tops[-1][trees] < routing.first_leaf).nonzero()
        nodes = routing.tops[-1][trees[tree_indices], paths] - routing.first_open
        candidates = self.candidates[:, trees]
        for bundle in batch.bundles:
            if len(
                bundle_trees := np.flatnonzero(
                    (candidates[..., None] == bundle.inputs).any((0, 2))
                )
            ):
                bundle_sums = np.zeros(
                    (len(trees), n_slots, prod(bundle.spans)), complex
                )
                bundle_sums[bundle_trees] = list(
                    batch.sums_by_tree(
                        bundle, [slots[i] for i in bundle_trees], n_slots
                    )
                )
                for feature, bins, by_bin in bundle.by_input(
                    bundle_sums[tree_indices, paths]
                ):
                    candidate, positions = (
                        candidates[:, tree_indices] == feature
                    ).nonzero()
                    sums[candidate, nodes[positions], bins] += by_bin[positions]
        if self.criterion.counts_rows:
            row_counts[nodes] += np.array(
                [_count_rows_per_slot(tree_slots, n_slots - 1) for tree_slots in slots]
            )[tree_indices, paths]

    def _add_by_way(
        self,
        sums: np.ndarray,
        row_counts: np.ndarray,
        routing: _RoutingTable,
        batch: TrainingBatch,
        trees: np.ndarray,
    ) -> None:
        """Accumulate each tree's histograms for several features at once. Used for shallow trees on many rows."""
        n_paths = 2**self.depth
        for tree, node_indices, tree_slots in zip(
            trees, routing.tops[-1][trees], self._slots(routing, batch, trees)
        ):
            paths = np.flatnonzero(node_indices < routing.first_leaf)
            nodes = node_indices[paths] - routing.first_open
            for candidate, histogram in batch.sums(
                self.candidates[:, tree], tree_slots, n_paths + 1
            ):
                sums[candidate, nodes, : histogram.shape[1]] += histogram[paths]
            if self.criterion.counts_rows:
                row_counts[nodes] += _count_rows_per_slot(tree_slots, n_paths)[paths]

    def _add_by_node(
        self,
        sums: np.ndarray,
        row_counts: np.ndarray,
        routing: _RoutingTable,
        batch: TrainingBatch,
        trees: np.ndarray,
    ) -> None:
        rows, (nodes, row_indices) = batch.rows, routing.open_nodes(
            trees, self._drawn(batch, trees)
        )
        node_offsets = nodes * self.shape.n_bins
        row_stats = _take_unchecked(batch.figures, row_indices)
        flat_indices = row_indices
        if len(trees) > 1:
            rows_per_tree = np.diff(
                _take_unchecked(self.trees, nodes).searchsorted(trees),
                append=len(nodes),
            )
            flat_indices = row_indices + (np.arange(len(trees)) * rows.n_rows).repeat(
                rows_per_tree
            )
        for histogram, columns in zip(sums, rows.columns[self.candidates[:, trees]]):
            cells = _take_unchecked(rows.bins[columns], flat_indices).astype(int)
            cells += node_offsets
            np.add.at(histogram.ravel(), cells, row_stats)
        if self.criterion.counts_rows:
            row_counts += np.bincount(nodes, minlength=len(row_counts))

    def next_level(self, sums: np.ndarray) -> bytes:
        """Return each open node's best valid split, given the sums over all rows. A node without one keeps its rows."""
        n_nodes = len(self.trees)
        histograms = sums[:-n_nodes].reshape(-1, n_nodes, self.shape.n_bins)
        row_counts = sums[-n_nodes:].real.astype(float)
        chunks = (
            slice(start, start + NODES_PER_BATCH)
            for start in range(0, n_nodes, NODES_PER_BATCH)
        )
        return b"".join(
            self._splits(histograms[:, chunk], row_counts[chunk], self.trees[chunk])
            for chunk in chunks
        )

    def _splits(
        self, histograms: np.ndarray, row_counts: np.ndarray, trees: np.ndarray
    ) -> bytes:
        criterion = self.criterion
        n_nodes = len(trees)
        n_bins = self.shape.n_bins
        cumulative = histograms.cumsum(2, complex).swapaxes(0, 1)
        total = cumulative[:, 0, -1:]
        left_target, left_size = (
            part.astype(np.float32, order="C").reshape(n_nodes, -1)
            for part in (cumulative.real, cumulative.imag)
        )
        right_target = left_target[:, -1:] - left_target
        right_size = left_size[:, -1:] - left_size
        scores = criterion.quality(left_target, left_size) + criterion.quality(
            right_target, right_size
        )
        min_child_size = np.float32(
            criterion.least_size(total.imag, row_counts[:, None])
        )
        scores *= np.minimum(left_size, right_size) >= min_child_size
        nodes, best = np.arange(n_nodes), scores.argmax(1)
        candidate, cut = np.divmod(best, n_bins)

        child_sums = total * [0, 1] + cumulative[nodes, candidate, cut][:, None] * [
            1,
            -1,
        ]
        gain = (
            criterion.quality(child_sums.real, child_sums.imag).sum(1)
            - criterion.quality(total.real, total.imag)[:, 0]
        )
        is_split = (gain > criterion.least_gain) & (scores[nodes, best] > 0)
        child_sums = np.where(is_split[:, None], child_sums, total * [1, 0])
        is_open = criterion.may_split(child_sums.real, child_sums.imag) & (
            self.depth + 1 < self.shape.max_depth
        )
        is_open[:, 1] &= is_split
        level = np.empty(n_nodes, NODE_DTYPE)
        level["column"], level["cut"] = self.candidates[candidate, trees], np.where(
            is_split, cut, n_bins - 1
        )
        level["is_open"], level["gain"] = is_open, gain * is_split
        level["value"] = criterion.value(child_sums.real, child_sums.imag) * ~is_open
        return level.tobytes()

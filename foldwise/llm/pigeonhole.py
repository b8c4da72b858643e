"""Exact Hamming distance search over 64-bit fingerprints, using the generalised pigeonhole principle.

The bits are split into m partitions, with thresholds of at least -1 that sum to ``max_distance - m + 1``.
Two fingerprints within ``max_distance`` then differ by no more than the threshold in at least one partition
(Qin et al. 2018). Correlated bits are grouped to confine skew to a few partitions, and dynamic programming
selects the thresholds that minimise the expected number of candidates for each fingerprint.

The leading bits of a partition identify a cell, which is the shuffle key. Each fingerprint is stored in one cell
per partition and replicated as a probe to the cells within its threshold, where the remaining bits are probed.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, combinations
from math import ceil, comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.llm.batches import bounded_slices, ranges
from foldwise.llm.components import EDGE_SCHEMA, UnionFind
from foldwise.runtime import collect_summary

N_BITS = 64
HISTOGRAM_BITS = 12
MAX_CELL_BITS = 16
CELLS_PER_TILE = 4
CANDIDATES_PER_BATCH = 2**19
STORED = -1

# Costs of shuffling one probe and of looking up one key, relative to verifying one candidate.
SHUFFLE_COST = 50
LOOKUP_COST = 5

BitPositions = Sequence[int]


def _extract_bits(fingerprints: np.ndarray, bits: BitPositions) -> np.ndarray:
    return sum(
        ((fingerprints >> bit & 1) << i for i, bit in enumerate(bits)),
        np.zeros(len(fingerprints), np.int64),
    )


def _bit_flip_masks(n_bits: int, distance: int) -> list[int]:
    return [
        sum(1 << bit for bit in bits) for bits in combinations(range(n_bits), distance)
    ]


def _hamming_ball_size(n_bits: int, distance: int) -> int:
    return sum(comb(n_bits, n_flipped) for n_flipped in range(distance + 1))


def _probing_cost(n_bits: int, cell_bits: int, threshold: int) -> int:
    return SHUFFLE_COST * _hamming_ball_size(
        min(cell_bits, n_bits), threshold
    ) + LOOKUP_COST * _hamming_ball_size(n_bits, threshold)


def partition_count(n_fingerprints: int, cell_bits: int, max_distance: int) -> int:
    """Return the lowest-cost partition count for uniform fingerprints. Larger corpora get fewer, wider partitions."""

    def estimate_cost(n_parts: int) -> float:
        width = N_BITS // n_parts
        thresholds = [(max_distance - part) // n_parts for part in range(n_parts)]
        return sum(
            _probing_cost(width, cell_bits, t)
            + _hamming_ball_size(width, t) * n_fingerprints / 2**width
            for t in thresholds
        )

    return min(range(2, max(max_distance, 2) + 1), key=estimate_cost)


def compute_bit_correlations(
    fingerprints: DataFrame, n_fingerprints: int
) -> np.ndarray:
    """Return the absolute pairwise bit correlations over all fingerprints, with 0 for constant bits."""

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair_counts = np.zeros((N_BITS, N_BITS))
        for batch in batches:
            bits = (
                batch["fingerprint"].to_numpy()[:, None] >> np.arange(N_BITS) & 1
            ).astype(float)
            pair_counts += bits.T @ bits
        yield pa.record_batch(
            {"pair": np.arange(pair_counts.size), "n": pair_counts.ravel()}
        )

    totals = collect_summary(
        fingerprints.mapInArrow(count_pairs, "pair long, n double")
        .groupBy("pair")
        .agg(F.sum("n").alias("n"))
    )
    joint_probs = (
        np.bincount(totals["pair"], totals["n"], N_BITS**2).reshape(N_BITS, N_BITS)
        / n_fingerprints
    )
    means = joint_probs.diagonal()
    stddevs = np.sqrt(means * (1 - means)).clip(min=1e-9)
    return np.abs(joint_probs - np.outer(means, means)) / np.outer(stddevs, stddevs)


def partition_bits(correlations: np.ndarray, n_parts: int) -> list[list[int]]:
    """Greedily group correlated bits into equal-width partitions, each seeded with the most correlated unassigned bit."""
    affinity = np.square(correlations) * (1 - np.eye(N_BITS))
    unassigned = list(range(N_BITS))
    parts = []
    for n_remaining in range(n_parts, 0, -1):
        part = []
        for _ in range(len(unassigned) // n_remaining):
            part.append(
                unassigned.pop(
                    affinity[np.ix_(unassigned, part or unassigned)]
                    .sum(axis=1)
                    .argmax()
                )
            )
        parts.append(part[::-1])
    return parts


def compute_distance_histograms(
    fingerprints: DataFrame, n_fingerprints: int, bit_groups: Sequence[BitPositions]
) -> dict[BitPositions, np.ndarray]:
    """Return a histogram per bit group, where ``[d, v]`` is the fraction of fingerprints at distance ``d`` from ``v``."""

    def extract_bits_sql(bits: BitPositions) -> str:
        return " + ".join(
            f"shiftleft(int(getbit(fingerprint, {bit})), {i})"
            for i, bit in enumerate(bits)
        )

    group_values = fingerprints.selectExpr(
        f"posexplode(array({', '.join(map(extract_bits_sql, bit_groups))})) AS (group_no, value)"
    )
    counts = collect_summary(group_values.groupBy("group_no", "value").count())
    group_ids, values, occurrences = (column.to_numpy() for column in counts.columns)
    histograms = {}
    for group_id, bits in enumerate(bit_groups):
        histograms[bits] = histogram = np.zeros(
            (len(bits) + 1, 2 ** len(bits)), np.float32
        )
        histogram[0, values[group_ids == group_id]] = (
            occurrences[group_ids == group_id] / n_fingerprints
        )
        for flip_mask in _bit_flip_masks(len(bits), 1):
            histogram[1:] += histogram[:-1, np.arange(histogram.shape[1]) ^ flip_mask]
    return histograms


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Return the lowest-cost thresholds that guarantee full recall, indexed by ``[partition, fingerprint]``.

    ``costs[p, u, f]`` is the cost of threshold ``u - 1`` in partition ``p`` for fingerprint ``f``. The units ``u``
    allocated to a fingerprint must sum to the largest value of ``u``, which is the maximum distance plus one.
    """
    n_parts, n_units, n_fingerprints = costs.shape
    min_costs, choices = costs[0], []
    for part in range(1, n_parts):
        options = [
            min_costs[total::-1] + costs[part, : total + 1] for total in range(n_units)
        ]
        choices.append(np.array([option.argmin(axis=0) for option in options]))
        min_costs = np.array([option.min(axis=0) for option in options])
    remaining = np.full(n_fingerprints, n_units - 1)
    units = []
    for choice in reversed(choices):
        units.append(choice[remaining, np.arange(n_fingerprints)])
        remaining = remaining - units[-1]
    return np.array([remaining, *reversed(units)]) - 1


@dataclass(frozen=True)
class SearchPlan:
    """Bit partitions and histograms for estimating candidate counts. Their size is independent of the corpus size."""

    max_distance: int
    n_prints: int
    parts: Sequence[BitPositions]
    cell_bits: int
    shares: dict[BitPositions, np.ndarray]

    def candidates(self, fingerprints: np.ndarray, part: BitPositions) -> np.ndarray:
        """Estimate the number of fingerprints within ``t`` bits of ``f`` in one partition, indexed by ``[t, f]``."""
        counts = np.zeros((self.max_distance + 1, len(fingerprints)))
        counts[0] = self.n_prints
        for bits in batched(part, HISTOGRAM_BITS):
            prev_counts = counts
            counts = np.zeros_like(counts)
            for distance, fractions in enumerate(
                self.shares[bits][: len(prev_counts), _extract_bits(fingerprints, bits)]
            ):
                counts[distance:] += (
                    fractions * prev_counts[: len(prev_counts) - distance]
                )
        return counts.cumsum(axis=0)

    def thresholds(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the thresholds for each fingerprint, indexed by ``[partition, fingerprint]``."""
        costs = np.zeros((len(self.parts), self.max_distance + 2, len(fingerprints)))
        for part_costs, part in zip(costs, self.parts):
            probe_costs = [
                [_probing_cost(len(part), self.cell_bits, t)]
                for t in range(self.max_distance + 1)
            ]
            part_costs[1:] = self.candidates(fingerprints, part) + probe_costs
        return allocate_thresholds(costs)

    def route(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Route fingerprints to cells. ``reach`` is ``STORED``, or a probe's remaining bit-flip budget in that cell."""
        for batch in batches:
            fingerprints = batch["fingerprint"].to_numpy()
            for part_id, (part, thresholds) in enumerate(
                zip(self.parts, self.thresholds(fingerprints))
            ):
                cell_ids = part_id << self.cell_bits | _extract_bits(
                    fingerprints, part[: self.cell_bits]
                )
                yield pa.record_batch(
                    {
                        "cell": cell_ids,
                        "fingerprint": fingerprints,
                        "reach": np.full(len(fingerprints), STORED),
                    }
                )
                for distance in range(thresholds.max() + 1):
                    should_probe = thresholds >= distance
                    probes = {
                        "fingerprint": fingerprints[should_probe],
                        "reach": thresholds[should_probe] - distance,
                    }
                    for flip_mask in _bit_flip_masks(self.cell_bits, distance):
                        yield pa.record_batch(
                            {"cell": cell_ids[should_probe] ^ flip_mask, **probes}
                        )

    def verify(self, tile: pa.Table) -> pa.Table:
        """Probe a tile's stored fingerprints and link candidates whose full distance is within ``max_distance``."""
        fingerprints = tile["fingerprint"].to_numpy()
        reach = tile["reach"].to_numpy()
        nodes, node_indices = np.unique(fingerprints, return_inverse=True)
        keys = _extract_bits(
            nodes,
            self.parts[tile["cell"][0].as_py() >> self.cell_bits][self.cell_bits :],
        )
        stored = node_indices[reach == STORED]
        stored = stored[np.argsort(keys[stored])]
        stored_keys = keys[stored]
        union_find = UnionFind(nodes)
        for distance in range(reach.max() + 1):
            probes = node_indices[reach >= distance]
            for flip_mask in _bit_flip_masks(int(keys.max()).bit_length(), distance):
                starts = np.searchsorted(stored_keys, keys[probes] ^ flip_mask)
                n_matches = (
                    np.searchsorted(stored_keys, keys[probes] ^ flip_mask, "right")
                    - starts
                )
                for chunk in bounded_slices(n_matches, CANDIDATES_PER_BATCH):
                    left = np.repeat(probes[chunk], n_matches[chunk])
                    right = stored[ranges(starts[chunk], n_matches[chunk])]
                    is_near_duplicate = (
                        np.bitwise_count((nodes[left] ^ nodes[right]).view(np.uint64))
                        <= self.max_distance
                    )
                    union_find.link(left[is_near_duplicate], right[is_near_duplicate])
        return union_find.stars()


def build_search_plan(
    fingerprints: DataFrame, max_distance: int, cell_rows: int
) -> SearchPlan:
    """Choose the bit partitions and cell size, and compute the distance histograms over all fingerprints."""
    n_fingerprints = max(fingerprints.count(), 1)
    cell_bits = min(((n_fingerprints - 1) // cell_rows).bit_length(), MAX_CELL_BITS)
    parts = partition_bits(
        compute_bit_correlations(fingerprints, n_fingerprints),
        partition_count(n_fingerprints, cell_bits, max_distance),
    )
    histograms = compute_distance_histograms(
        fingerprints,
        n_fingerprints,
        [bits for part in parts for bits in batched(part, HISTOGRAM_BITS)],
    )
    return SearchPlan(
        max_distance,
        n_fingerprints,
        parts,
        min(cell_bits, *map(len, parts)),
        histograms,
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, cell_rows: int = 4096
) -> DataFrame:
    """Return ``node, root`` edges with the same connected components as all pairs within ``max_distance`` bits.

    ``fingerprints`` must be a materialised table of distinct ``fingerprint`` values. Each cell holds about
    ``cell_rows`` of them. Skewed cells are split into tiles, each with a subset of the stored rows and of the probes.
    A tile returns a spanning forest instead of all pairs, which avoids quadratic growth on near-duplicate clusters.
    """
    if not 0 <= max_distance < N_BITS // 2:
        raise ValueError(f"max_distance must lie from 0 to {N_BITS // 2 - 1}")
    fingerprints = fingerprints.select("fingerprint")
    plan = build_search_plan(fingerprints, max_distance, cell_rows)
    routes = fingerprints.mapInArrow(
        plan.route, "cell long, fingerprint long, reach long"
    )
    tile_rows = CELLS_PER_TILE * max(cell_rows, ceil(plan.n_prints / 2**plan.cell_bits))

    # Safe to broadcast: there are at most 2 ** MAX_CELL_BITS cells per bit partition, regardless of corpus size.
    cells = routes.groupBy("cell").agg(
        F.ceil(F.count_if(F.col("reach") == STORED) / tile_rows).alias("n_stored"),
        F.ceil(F.count_if(F.col("reach") != STORED) / tile_rows).alias("n_probing"),
    )
    tiles = routes.join(
        F.broadcast(cells.where("n_stored > 0 AND n_probing > 0")), "cell"
    ).selectExpr(
        *routes.columns,
        f"""explode(if(
            reach = {STORED},
            transform(sequence(0, n_probing - 1), probing -> probing * n_stored + pmod(hash(fingerprint), n_stored)),
            transform(sequence(0, n_stored - 1), stored -> pmod(hash(fingerprint), n_probing) * n_stored + stored)
        )) AS tile""",
    )
    return tiles.groupBy("cell", "tile").applyInArrow(
        lambda tile: plan.verify(tile), EDGE_SCHEMA
    )

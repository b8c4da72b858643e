"""Exact inner-product search within score windows using BOND, a vertical scan (de Vries et al., 2002).

Rows are hash-partitioned by id into segments, and queries into blocks. Each task processes one block against one
segment, whose vectors are stored in columnar layout. For each query it scans a few columns at a time, starting with
the query's largest-magnitude elements. Per-column min/max values bound the contribution of the unread columns, and a
row is pruned from the candidate bitmap once it cannot reach the top k of any window. The remaining candidates end up
with exact scores, and Spark merges the per-segment results.
"""

from __future__ import annotations

from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foldwise.llm.vectors import as_matrix
from foldwise.runtime import core_count

# Target number of vector elements per segment or block. Smaller segments are used only to occupy idle cores.
TILE_VALUES = 2**21
MIN_SEGMENT_ROWS = 4096
COLUMNS_PER_STEP = 8
LOWEST_SCORE, HIGHEST_SCORE = -(2**62), 2**62

_MATCHES_SCHEMA = "query_id long, window_no long, id long, score long"


def entry_limit(dimension: int) -> int:
    """Return the exclusive limit on element magnitude that keeps scores and their bounds from overflowing a long."""
    return isqrt(HIGHEST_SCORE // max(dimension, 1))


class Segment:
    """A partition of rows in columnar layout, deduplicated by id by keeping the smallest (label, vector)."""

    def __init__(
        self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray
    ) -> None:
        has_duplicates = len(np.unique(ids)) < len(ids)
        order = (
            np.lexsort([*vectors.T[::-1], labels, ids])
            if has_duplicates
            else ids.argsort()
        )
        order = order[np.unique(ids[order], return_index=True)[1]]
        self.ids = ids[order]
        self.labels = labels[order]
        self.columns = np.ascontiguousarray(vectors[order].T)
        self.extremes = np.stack([self.columns.min(1), self.columns.max(1)])
        self.n_entries_read = 0

    def survivors(
        self, query: np.ndarray, bitmap: np.ndarray, windows: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Prune the candidates in ``bitmap`` and return the remaining row indices with their exact scores.

        The result contains at least the top ``k`` rows of every window, including all ties.
        """
        order = np.argsort(-np.abs(query), kind="stable")[: np.count_nonzero(query)]
        contributions = np.sort(self.extremes[:, order] * query[order], axis=0)
        min_remaining, max_remaining = contributions.sum(
            1, keepdims=True
        ) - contributions.cumsum(1)
        rows = np.arange(len(bitmap))
        scores = np.zeros(len(bitmap), np.int64)
        for start in range(0, len(order), COLUMNS_PER_STEP):
            # Reading whole columns is fastest while the bitmap is dense; switch to row indices once it is sparse.
            if 4 * np.count_nonzero(bitmap) < len(bitmap):
                rows = rows[bitmap]
                scores = scores[bitmap]
                bitmap = bitmap[bitmap]
            cols = order[start : start + COLUMNS_PER_STEP]
            entries = (
                self.columns[cols]
                if len(rows) == len(self.ids)
                else self.columns[cols[:, None], rows]
            )
            self.n_entries_read += entries.size
            scores += np.einsum("c,cr->r", query[cols], entries)
            last = start + len(cols) - 1
            bitmap = bitmap & _top_k_candidate_mask(
                scores + min_remaining[last],
                scores + max_remaining[last],
                bitmap,
                windows,
                k,
            )
        return rows[bitmap], scores[bitmap]

    def best(
        self, query: np.ndarray, bitmap: np.ndarray, windows: np.ndarray, k: int
    ) -> np.ndarray:
        """Return (window number, id, score) for each window's top ``k`` rows in ``bitmap``; smaller ids win ties."""
        (rows, scores), matches = self.survivors(query, bitmap, windows, k), []
        for window_no, (low, high) in enumerate(windows):
            in_window = np.flatnonzero((low <= scores) & (scores <= high))
            top_k = in_window[np.argsort(-scores[in_window], kind="stable")[:k]]
            matches.append(
                np.column_stack(
                    [
                        np.full(len(top_k), window_no),
                        self.ids[rows[top_k]],
                        scores[top_k],
                    ]
                )
            )
        return np.vstack(matches)


def _top_k_candidate_mask(
    lower: np.ndarray,
    upper: np.ndarray,
    bitmap: np.ndarray,
    windows: np.ndarray,
    k: int,
) -> np.ndarray:
    """Return a mask of rows that can still reach any window's top ``k``, given ``lower`` and ``upper`` score bounds."""
    is_candidate = np.zeros_like(bitmap)
    for low, high in windows:
        if (
            len(in_window_bounds := lower[bitmap & (low <= lower) & (upper <= high)])
            >= k
        ):
            low = np.partition(in_window_bounds, -k)[-k]
        if low <= high:
            is_candidate |= (low <= upper) & (lower <= high)
    return is_candidate


def top_k_per_window(
    queries: DataFrame,
    corpus: DataFrame,
    n_rows: int,
    dimension: int,
    k: int,
    same_label: bool,
) -> DataFrame:
    """Return the top ``k`` matches per query and window as ``query_id, window_no, id, score`` and a 1-based ``rank``.

    Both inputs have ``id``, ``label`` and a ``vector`` of longs below ``entry_limit``. ``queries`` also has
    ``windows``, a non-empty array of inclusive ``[low, high]`` pairs, and should be materialised, as it is read twice.
    If ``same_label`` is true, only rows with the query's label are searched; otherwise, only rows with a different
    label. Self-matches are excluded.
    """
    tile_rows = max(TILE_VALUES // max(dimension, 1), 1)
    n_blocks = queries.count() // tile_rows + 1
    min_segments = min(
        core_count(corpus.sparkSession) // n_blocks, n_rows // MIN_SEGMENT_ROWS
    )
    n_segments = max(n_rows // tile_rows + 1, min_segments)
    n_tiles = n_blocks * n_segments

    def scan_tile(tile: pa.Table) -> pa.Table:
        query_rows = tile.filter(tile["windows"].is_valid())
        corpus_rows = tile.filter(tile["windows"].is_null())
        matches = [np.empty((0, 4), np.int64)]
        if corpus_rows.num_rows:
            segment = Segment(
                corpus_rows["id"].to_numpy(),
                corpus_rows["label"].to_numpy(),
                as_matrix(corpus_rows["vector"], dimension),
            )
            query_metadata = (
                query_rows[name].to_pylist() for name in ("id", "label", "windows")
            )
            for query, query_id, label, windows in zip(
                as_matrix(query_rows["vector"], dimension), *query_metadata
            ):
                bitmap = ((segment.labels == label) == same_label) & (
                    segment.ids != query_id
                )
                matches.append(
                    np.insert(
                        segment.best(query, bitmap, np.array(windows), k),
                        0,
                        query_id,
                        axis=1,
                    )
                )
        return pa.table(
            list(np.vstack(matches).T), ["query_id", "window_no", "id", "score"]
        )

    block, segment = (
        F.pmod(F.xxhash64("id"), F.lit(n)) for n in (n_blocks, n_segments)
    )
    query_tiles = F.sequence(block * n_segments, (block + 1) * n_segments - 1)
    corpus_tiles = F.sequence(segment, F.lit(n_tiles - 1), F.lit(n_segments))
    tiled = queries.select(
        "id", "label", "vector", "windows", F.explode(query_tiles).alias("tile")
    ).unionByName(
        corpus.select("id", "label", "vector", F.explode(corpus_tiles).alias("tile")),
        allowMissingColumns=True,
    )
    n_tasks = min(n_tiles, 2**22)
    tiled = tiled.withColumn(
        "task", (F.col("tile") % n_tasks).cast("int")
    ).repartitionById(n_tasks, "task")
    rank_window = Window.partitionBy("query_id", "window_no").orderBy(
        F.desc("score"), "id"
    )
    matches = tiled.groupBy("task", "tile").applyInArrow(scan_tile, _MATCHES_SCHEMA)
    return matches.withColumn("rank", F.row_number().over(rank_window)).where(
        F.col("rank") <= k
    )

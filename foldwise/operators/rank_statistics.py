"""Exact rank statistics: Spearman's correlation and the Kolmogorov-Smirnov (KS) distance.

The values of all groups and features go through one range-partitioned sort. The value is the only sort key,
so Spark can use radix sort. Each task summarises its sorted rows in streaming chunks, and the partial results
are combined using cumulative counts. The first and last values of a chunk are summarised separately from
its interior, so a heavily repeated value can span many tasks instead of being shuffled into one.

The operators take a materialized ``feature_summary`` for the groups and their sizes, and its grouping key, if any.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.functions.sql import (
    with_derived_columns,
    to_aliased_columns,
    over,
    quoted,
)
from foldwise.runtime import create_literal_df, coalesce_batches

STRETCH_ROWS = 2_000_000

ColumnArrays = dict[str, np.ndarray]


def _split_range(
    chunk: pa.Table, n_series: int
) -> Iterator[tuple[float, list[ColumnArrays]]]:
    """Split a sorted chunk into first-value, interior and last-value segments, yielding (minimum, rows by series)."""
    columns = {name: chunk[name].to_numpy() for name in chunk.column_names}
    series_ids = columns.pop("series").astype(np.min_scalar_type(n_series))
    values = columns["value"]
    interior_bounds = values.searchsorted(values[0], "right"), values.searchsorted(
        values[-1]
    )
    for start, end in pairwise(sorted({0, *interior_bounds, len(values)})):
        order = start + series_ids[start:end].argsort(kind="stable")
        indices_by_series = np.split(
            order, np.bincount(series_ids[start:end], minlength=n_series).cumsum()[:-1]
        )
        yield values[start], [
            {name: column[indices] for name, column in columns.items()}
            for indices in indices_by_series
        ]


class _SeriesIndex:
    """Assigns a series ID to each (group, feature) pair, ordered by group, and stores its non-null count."""

    def __init__(
        self, summary: DataFrame, features: Sequence[str], key: str | None
    ) -> None:
        count_rows = summary.select(
            F.col(key) if key else F.lit(""), "feature", "n_present"
        ).collect()
        sizes = {
            (group, feature): n_present for group, feature, n_present in count_rows
        }
        self.features, self.key = list(features), key
        self.groups = sorted({group for group, _ in sizes})
        self.names = [(group, feature) for group in self.groups for feature in features]
        self.sizes = [sizes[name] for name in self.names]

    def sweep(
        self,
        rows: DataFrame,
        summarise_segment: Callable[[list[ColumnArrays]], Sequence[Sequence[float]]],
        stat_aggs: Mapping[str, str],
        carry: Sequence[str] = (),
    ) -> DataFrame:
        """Sort all values and return one row per ``series`` and segment, with the segment's minimum as ``lowest``.

        ``summarise_segment`` takes a segment's sorted rows by series and returns the statistics of each series.
        When a value spans several tasks, their statistics are merged using the aggregates in ``stat_aggs``.
        """
        n_series = len(self.names)
        chunk_size = STRETCH_ROWS

        def summarise_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in coalesce_batches(batches, chunk_size):
                for min_value, segment in _split_range(chunk, n_series):
                    stats = np.array(summarise_segment(segment), float)
                    nonzero_ids = np.flatnonzero(stats.any(axis=1))
                    key_columns = {
                        "series": nonzero_ids,
                        "lowest": np.full(len(nonzero_ids), min_value),
                    }
                    yield pa.RecordBatch.from_pydict(
                        key_columns | dict(zip(stat_aggs, stats[nonzero_ids].T))
                    )

        group_index = (
            F.array_position(F.lit(self.groups), F.col(self.key)) - 1
            if self.key
            else F.lit(0)
        )
        return (
            rows.withColumn("first_series", group_index * len(self.features))
            .selectExpr(
                "first_series",
                *carry,
                f"posexplode(array({', '.join(map(quoted, self.features))}))",
            )
            .where("col IS NOT NULL")
            .selectExpr(
                "int(first_series + pos) AS series",
                "double(col) AS value",
                *carry,
                "spark_partition_id() AS salt",
            )
            .repartitionByRange("value", "salt")
            .drop("salt")
            .sortWithinPartitions("value")
            .mapInArrow(
                summarise_partition,
                ", ".join(
                    [
                        "series BIGINT, lowest DOUBLE",
                        *(f"{name} DOUBLE" for name in stat_aggs),
                    ]
                ),
            )
            .repartition("series")
            .groupBy("series", "lowest")
            .agg(
                *to_aliased_columns(
                    **{name: f"{agg}({name})" for name, agg in stat_aggs.items()}
                )
            )
        )

    def labelled(self, results_df: DataFrame) -> DataFrame:
        """Replace the ``series`` ID with its group key and feature name."""
        records = [(series_id, *name) for series_id, name in enumerate(self.names)]
        lookup_df = create_literal_df(
            results_df.sparkSession,
            records,
            f"series BIGINT, {self.key or '_group'} STRING, feature STRING",
        )
        return (
            F.broadcast(lookup_df).join(results_df, "series").drop("series", "_group")
        )


def _local_rank_stats(series: ColumnArrays) -> tuple[float, float, float, float]:
    """Return the row count, positive count, centered rank sum of the positives, and sum of all squared centered ranks."""
    values, labels = series["value"], series["label"]
    tie_bounds = np.flatnonzero(np.diff(values, prepend=np.nan, append=np.nan) != 0)
    centered_ranks = np.repeat(
        (tie_bounds[:-1] + tie_bounds[1:] - len(values)) / 2, np.diff(tie_bounds)
    )
    return (
        len(values),
        labels.sum(),
        centered_ranks @ labels,
        centered_ranks @ centered_ranks,
    )


def spearman_with_label(
    rows: DataFrame, features: Sequence[str], summary: DataFrame, key: str | None = None
) -> DataFrame:
    """Compute Spearman's ``rho`` between each feature's non-null values and the label, using average ranks for ties."""
    series_index = _SeriesIndex(summary, features, key)
    stat_aggs = dict.fromkeys(["size", "positives", "positive_ranks", "squares"], "sum")
    segments_df = series_index.sweep(
        rows,
        lambda segment: list(map(_local_rank_stats, segment)),
        stat_aggs,
        ["label"],
    )
    rank_offset = f"sum(size) {over(['series'], 'lowest')} - (size + sum(size) {over(['series'])}) / 2"
    rank_squares = "sum(size * middle * middle + squares)"
    label_squares = "sum(positives) * sum(size - positives) / sum(size)"
    rho = f"try_divide(sum(positives * middle + positive_ranks), sqrt({rank_squares} * {label_squares}))"
    return series_index.labelled(
        with_derived_columns(segments_df, middle=rank_offset)
        .groupBy("series")
        .agg(*to_aliased_columns(rho=rho))
    )


def _local_cdf_differences(
    sample: np.ndarray, anchor: np.ndarray, n: int, m: int
) -> tuple[float, float, float, float]:
    """Return both counts and the maximum and minimum empirical CDF difference before the last value."""
    steps = np.unique(np.concatenate([sample, anchor[-1:]]))
    cdf_diffs = [
        sample.searchsorted(steps, side) / n - anchor.searchsorted(steps, side) / m
        for side in ("left", "right")
    ]
    interior_diffs = np.concatenate(cdf_diffs)[:-1]
    return (
        len(sample),
        len(anchor),
        interior_diffs.max(initial=0),
        interior_diffs.min(initial=0),
    )


def ks_distances(
    rows: DataFrame,
    features: Sequence[str],
    summary: DataFrame,
    key: str,
    anchors: Sequence[str],
) -> DataFrame:
    """Compute the per-feature KS distance ``ks`` between each group and each ``anchor`` (reference) group.

    ``ks_scale`` is the scale of the distance expected from sampling noise alone. The largest CDF difference
    occurs at or just before one of the group's own values, so anchor rows never need to be replicated.
    """
    series_index = _SeriesIndex(summary, features, key)
    id_by_name = {name: series_id for series_id, name in enumerate(series_index.names)}
    anchor_ids_by_series = [
        [id_by_name.get((anchor, feature)) for anchor in anchors]
        for _, feature in series_index.names
    ]
    sizes = series_index.sizes

    def compare_to_anchor(
        segment: list[ColumnArrays], series_id: int, anchor_id: int | None
    ) -> tuple[float, ...]:
        if (
            anchor_id in (None, series_id)
            or not sizes[series_id]
            or not sizes[anchor_id]
        ):
            return 0, 0, 0, 0
        return _local_cdf_differences(
            segment[series_id]["value"],
            segment[anchor_id]["value"],
            sizes[series_id],
            sizes[anchor_id],
        )

    def summarise_segment(segment: list[ColumnArrays]) -> list[list[float]]:
        return [
            [
                x
                for anchor_id in anchor_ids
                for x in compare_to_anchor(segment, series_id, anchor_id)
            ]
            for series_id, anchor_ids in enumerate(anchor_ids_by_series)
        ]

    stat_aggs, cdf_diffs, distances = {}, {}, []
    for i in range(len(anchors)):
        stat_aggs |= {
            f"n_{i}": "sum",
            f"m_{i}": "sum",
            f"rise_{i}": "max",
            f"fall_{i}": "min",
        }
        for name, frame in (
            ("before", "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"),
            ("after", ""),
        ):
            cdf_exprs = (
                f"try_divide(sum({x}_{i}) {over(['series'], 'lowest', frame)}, sum({x}_{i}) {over(['series'])})"
                for x in "nm"
            )
            cdf_diffs[f"{name}_{i}"] = f"coalesce({' - '.join(cdf_exprs)}, 0D)"
        max_diff = f"max(greatest(abs(after_{i}), abs(before_{i} + rise_{i}), abs(before_{i} + fall_{i})))"
        scale = f"sqrt(try_divide(sum(n_{i} + m_{i}), sum(n_{i}) * sum(m_{i})))"
        distances.append(
            F.struct(
                F.lit(anchors[i]).alias("anchor"),
                *to_aliased_columns(ks=max_diff, ks_scale=scale),
            )
        )
    segments_df = with_derived_columns(
        series_index.sweep(rows, summarise_segment, stat_aggs), **cdf_diffs
    )
    distances_df = segments_df.groupBy("series").agg(F.inline(F.array(*distances)))
    return series_index.labelled(distances_df.where("ks_scale IS NOT NULL"))

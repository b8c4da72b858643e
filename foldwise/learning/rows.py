"""Training data that is checkpointed once to shared storage and reused across any number of fits."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import replace
from functools import cached_property
from math import ceil
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.functions.sql import with_derived_columns, quoted
from foldwise.learning.fits import Block, FitSpec, as_block, get_required_columns
from foldwise.operators.sums import Vectors, aggregate_vectors
from foldwise.runtime import (
    PARTITION_BYTES,
    compute_column_checksums,
    core_count,
    collect_summary,
    checkpoint_and_clean_shuffles,
)

LEAST_PARTITION_ROWS = 5_000

Item = TypeVar("Item")


def _select_required_columns(
    fits: Sequence[FitSpec], rows: DataFrame, extra_cols: Sequence[str]
) -> DataFrame:
    groups = {fit.group for fit in fits}
    filtered_df = (
        rows
        if None in groups or not groups
        else rows.where(F.col("group_no").isin(sorted(groups)))
    )
    return filtered_df.select(*get_required_columns(fits, rows.columns), *extra_cols)


def _packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        with pa.ipc.new_stream(sink := pa.BufferOutputStream(), batch.schema) as stream:
            stream.write_batch(batch)
        yield pa.record_batch({"pack": [sink.getvalue().to_pybytes()]})


def _deserialise_batches(serialised: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    return (
        pa.ipc.open_stream(payload.as_buffer()).read_next_batch()
        for payload in serialised["pack"]
    )


class TrainingRows:
    """A checkpointed training dataset.

    ``rows`` must have a unique ``row_id`` and the label, input and fold columns referenced by the fits.
    ``derived`` columns are not materialised; each pass recomputes them from their expressions.
    """

    def __init__(
        self,
        rows: DataFrame,
        derived: Mapping[str, str] | None = None,
        is_stored: bool = False,
    ) -> None:
        self._stored = rows if is_stored else checkpoint_and_clean_shuffles(rows)
        self._derived = dict(derived or {})
        self.rows = self._with_derived(self._stored)
        self._ordered = {}

    def _with_derived(self, rows: DataFrame) -> DataFrame:
        return with_derived_columns(rows, **self._derived) if self._derived else rows

    def deriving(self, column_exprs: Mapping[str, str]) -> TrainingRows:
        """Return a dataset with additional derived columns, backed by the same checkpoint."""
        return TrainingRows(self._stored, self._derived | column_exprs, is_stored=True)

    @cached_property
    def _counts(self) -> tuple[int, dict[str, int]]:
        count_exprs = (f"count({quoted(name)})" for name in self.rows.columns)
        n_rows, *non_null_counts = self.rows.selectExpr(
            "count(*)", *count_exprs
        ).first()
        return n_rows, dict(zip(self.rows.columns, non_null_counts))

    @cached_property
    def _checksums(self) -> dict[str, int]:
        return compute_column_checksums(self.rows)

    @property
    def n_rows(self) -> int:
        """The total row count."""
        return self._counts[0]

    def has_gaps(self, column: str) -> bool:
        """Return whether the column contains any nulls."""
        return self._counts[1][column] < self.n_rows

    def contents(self, fits: Sequence[FitSpec]) -> dict[str, int]:
        """Return a checksum of each column required by ``fits``, independent of row order."""
        return {
            name: self._checksums[name]
            for name in sorted(get_required_columns(fits, self._checksums))
        }

    def class_sizes(self, fits: Sequence[FitSpec]) -> list[tuple[int, int]]:
        """Return the total and positive training row counts for each fit."""
        exprs = (
            f"struct(count_if({fit.is_learned}), count_if({fit.is_learned} AND {fit.label} = 1))"
            for fit in fits
        )
        return list(map(tuple, self.rows.selectExpr(*exprs).first()))

    def sample(self, fits: Sequence[FitSpec], n_rows: int) -> Block:
        """Collect the columns required by ``fits`` for about ``n_rows`` rows, sampled by a hash of ``row_id``."""
        sample_df = self.rows.where(
            f"pmod(xxhash64(row_id, 'sample'), {max(self.n_rows, 1)}) < {n_rows}"
        )
        return as_block(
            collect_summary(
                sample_df.select(get_required_columns(fits, self.rows.columns)),
                2 * n_rows + 100,
            )
        )

    def _n_partitions(self, core_fraction: float = 1.0) -> int:
        min_partitions = -(
            -8 * self.n_rows * len(self._stored.columns) // PARTITION_BYTES
        )
        n_cores = ceil(min(core_fraction, 1) * core_count(self.rows.sparkSession))
        return max(min_partitions, min(n_cores, self.n_rows // LEAST_PARTITION_ROWS))

    def _placed(self, n_partitions: int) -> DataFrame:
        return self._stored.repartition(n_partitions, "row_id").sortWithinPartitions(
            "row_id"
        )

    def in_fixed_order(self, core_fraction: float = 1.0) -> DataFrame:
        """Partition and sort all rows by ``row_id``, for jobs that each use about ``core_fraction`` of the cores.

        Spark ML samples by row position, so a deterministic order makes seeded runs reproducible on the same cluster.
        """
        if (n_partitions := self._n_partitions(core_fraction)) not in self._ordered:
            self._ordered[n_partitions] = self._with_derived(
                checkpoint_and_clean_shuffles(self._placed(n_partitions))
            )
        return self._ordered[n_partitions]

    def packs(
        self, fits: Sequence[FitSpec], extra_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Serialise the columns required by ``fits`` plus ``extra_cols``, one Arrow batch per output row.

        Row order is deterministic, and features are cast to single precision. Once the result is materialised,
        each pass can send the batches to Python without per-row conversion.
        """
        df = _select_required_columns(
            fits, self._with_derived(self._placed(self._n_partitions())), extra_cols
        )
        uncast_cols = {
            *extra_cols,
            *get_required_columns(
                [replace(fit, inputs=()) for fit in fits], df.columns
            ),
        }
        float_casts = {
            name: f"float(double({quoted(name)}))"
            for name in df.columns
            if name not in uncast_cols
        }
        return with_derived_columns(df, **float_casts).mapInArrow(
            _packed, "pack BINARY"
        )

    def total(
        self,
        fits: Sequence[FitSpec],
        items: Sequence[Item],
        compute_stats: Callable[[Item, Block], np.ndarray],
        n_values: int = 0,
        extra_cols: Sequence[str] = (),
        serialised_df: DataFrame | None = None,
    ) -> list[np.ndarray]:
        """Sum ``compute_stats(item, block)`` over all rows for each item, in a single pass.

        Each block has the columns required by ``fits`` plus ``extra_cols``. Groups that no fit uses are filtered out.
        Callers that run many passes can supply the materialised output of ``packs`` as ``serialised_df``, which is
        then read instead of the rows.
        """
        is_serialised = serialised_df is not None

        def compute_partial_sums(batch: pa.RecordBatch) -> Vectors:
            blocks = map(
                as_block, _deserialise_batches(batch) if is_serialised else [batch]
            )
            return (
                (index, compute_stats(item, block))
                for block in blocks
                for index, item in enumerate(items)
            )

        source_df = (
            serialised_df
            if is_serialised
            else _select_required_columns(fits, self.rows, extra_cols)
        )
        n_partitions = (
            serialised_df if is_serialised else self.rows
        ).rdd.getNumPartitions()
        totals = aggregate_vectors(
            source_df, compute_partial_sums, n_partitions, n_values, one_of_many=True
        )
        if not totals:
            columns = [*get_required_columns(fits, self.rows.columns), *extra_cols]
            return [
                compute_stats(item, dict.fromkeys(columns, np.empty(0)))
                for item in items
            ]
        return [totals[index] for index in range(len(items))]

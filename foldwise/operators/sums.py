"""Tree aggregation of NumPy vectors computed per DataFrame partition."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.runtime import init_worker

FAN_IN = 16
MAX_COLLECTED_VALUES = 16_000_000

Vectors = Iterable[tuple[int, np.ndarray]]

_SCHEMA = "key BIGINT, origin BIGINT, vector BINARY"
_ARROW_SCHEMA = pa.schema(
    [("key", pa.int64()), ("origin", pa.int64()), ("vector", pa.binary())]
)


def _sum_by_key(vectors: Vectors) -> dict[int, np.ndarray]:
    totals = {}
    for key, vector in vectors:
        totals[key] = (
            totals[key] + vector if key in totals else np.asarray(vector, float)
        )
    return totals


def _packed(totals: dict[int, np.ndarray], partition_id: int) -> pa.Table:
    vectors = [vector.tobytes() for vector in totals.values()]
    return pa.table(
        [list(totals), [partition_id] * len(totals), vectors], schema=_ARROW_SCHEMA
    )


def _unpack_vectors(partial_sums: pa.Table) -> Vectors:
    """Yield ``(key, vector)`` pairs by ``origin``, so floating-point sums do not depend on task completion order."""
    for row in partial_sums.sort_by("origin").to_pylist():
        yield row["key"], np.frombuffer(row["vector"])


def sparse(vector: np.ndarray) -> bytes:
    """Losslessly serialise a complex vector in sparse form, using the narrowest dtype if all values are counts."""
    nonzero_mask = (vector.view(vector.real.dtype) != 0).view(np.uint16) != 0
    values = vector.take(np.flatnonzero(nonzero_mask)).view(vector.real.dtype)
    if 0 <= values.min(initial=0) and (max_value := values.max(initial=0)) < 2**32:
        counts = values.astype(np.min_scalar_type(int(max_value)))
        values = counts if np.array_equal(counts, values) else values
    return pickle.dumps((len(vector), np.packbits(nonzero_mask), values))


def sum_sparse_vectors(partial_sums: pa.Table) -> np.ndarray:
    """Sum the ``sparse``-encoded ``vector`` column, deserialising one vector at a time."""
    total = None
    for payload in partial_sums["vector"]:
        length, nonzero_mask, values = pickle.loads(payload.as_buffer())
        total = np.zeros(length, complex) if total is None else total
        np.add.at(
            total,
            np.flatnonzero(np.unpackbits(nonzero_mask).view(bool)),
            values.astype(float).view(complex),
        )
    return total


def _tree_reduce(
    partial_sums: DataFrame,
    n_partitions: int,
    max_per_key: int,
    combine: Callable[[pa.Table], bytes],
) -> DataFrame:
    def merge_group(group: pa.Table) -> pa.Table:
        key = group["key"][0].as_py()
        origin = group["origin"][0].as_py() // FAN_IN
        return pa.table([[key], [origin], [combine(group)]], schema=_ARROW_SCHEMA)

    while n_partitions > max_per_key:
        partial_sums = partial_sums.groupBy(
            "key", F.expr(f"origin DIV {FAN_IN}")
        ).applyInArrow(merge_group, _SCHEMA)
        n_partitions = -(-n_partitions // FAN_IN)
    return partial_sums


def tree_sum(
    partial_sums: DataFrame, n_partitions: int, max_per_key: int = 1
) -> DataFrame:
    """Sum ``(key, origin, vector)`` rows by tree reduction until each key has at most ``max_per_key`` rows."""
    return _tree_reduce(
        partial_sums,
        n_partitions,
        max_per_key,
        lambda group: _sum_by_key(_unpack_vectors(group)).popitem()[1].tobytes(),
    )


def tree_sum_and_finalise(
    partial_sums: DataFrame,
    n_partitions: int,
    finalise: Callable[[int, np.ndarray], bytes],
) -> DataFrame:
    """Sum ``sparse`` vectors by tree reduction and apply ``finalise(key, sum)`` in each key's final task."""

    def finalise_group(group: pa.Table) -> pa.Table:
        key = group["key"][0].as_py()
        return pa.table(
            [[key], [0], [finalise(key, sum_sparse_vectors(group))]],
            schema=_ARROW_SCHEMA,
        )

    reduced = _tree_reduce(
        partial_sums,
        n_partitions,
        FAN_IN,
        lambda group: sparse(sum_sparse_vectors(group)),
    )
    return reduced.groupBy("key").applyInArrow(finalise_group, _SCHEMA)


def aggregate_vectors(
    df: DataFrame,
    map_batch: Callable[[pa.RecordBatch], Vectors],
    n_partitions: int,
    n_values: int = 0,
    one_of_many: bool = False,
) -> dict[int, np.ndarray]:
    """Apply ``map_batch`` to each record batch and sum the resulting vectors by key.

    Uses a tree reduction, so neither a task nor the driver receives more than ``FAN_IN`` vectors per key,
    however many partitions ``df`` has. Pass ``n_values``, the combined length of all sums, if it may be
    large; the driver then collects only the final sums. Set ``one_of_many`` in multi-pass jobs to
    initialise the workers for subsequent passes.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if one_of_many:
            init_worker()
        totals = _sum_by_key(vector for batch in batches for vector in map_batch(batch))
        yield from _packed(totals, TaskContext.get().partitionId()).to_batches()

    max_per_key = FAN_IN if n_values * FAN_IN <= MAX_COLLECTED_VALUES else 1
    return _sum_by_key(
        _unpack_vectors(
            tree_sum(
                df.mapInArrow(sum_partition, _SCHEMA), n_partitions, max_per_key
            ).toArrow()
        )
    )

"""PCA whitening of embeddings along their leading components, without materialising the covariance matrix.

The eigensolver only needs the product of the covariance matrix with a few vectors. Each task centres its rows and
multiplies them by the vectors and then by their own transpose, and Spark sums the results by tree aggregation. Compute
and memory are therefore linear in the dimension, not quadratic, and each task emits only ``dimension * block`` values.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.llm.davidson import largest_eigenpairs
from foldwise.llm.vectors import as_matrix, is_valid_vector, infer_dimension
from foldwise.operators.sums import Vectors, aggregate_vectors
from foldwise.runtime import PARTITION_BYTES, core_count, reliable_checkpoint

BLOCK_VALUES = 2**17
LEAST_PARTITION_BYTES = 4 * 2**20
# Components below this fraction of the largest variance contain only rounding error.
MIN_VARIANCE = 1e-11


@dataclass(frozen=True)
class WhiteningModel:
    """The ``mean`` of ``n_rows`` vectors and their unit-norm ``components``, as columns sorted by descending ``variances``.

    ``residuals`` holds each component's eigenvector residual. ``identity_error`` is the maximum absolute difference
    between the covariance of all whitened rows and the identity matrix. All covariances are normalised by ``n_rows``.
    """

    n_rows: int
    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    residuals: np.ndarray
    identity_error: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def applies_to(self, vector: Column) -> Column:
        """Check whether a vector is valid and has the fitted dimension."""
        return is_valid_vector(vector) & (F.size(vector) == len(self.mean))

    def whiten(self, vector: Column) -> Column:
        """Project a vector onto the components and scale to unit variance. Return null if it fails ``applies_to``."""
        mean = self.mean
        scaled_components = self.components / np.sqrt(self.variances)

        @F.arrow_udf("array<double>")
        def project(vectors: pa.Array) -> pa.Array:
            lengths = (
                vectors.is_valid().to_numpy(zero_copy_only=False)
                * scaled_components.shape[1]
            )
            whitened = (
                (as_matrix(vectors, len(mean)) - mean) @ scaled_components
                if lengths.any()
                else np.empty(0)
            )
            offsets = np.cumulative_sum(lengths, include_initial=True, dtype=np.int32)
            return pa.ListArray.from_arrays(
                offsets, whitened.ravel(), mask=vectors.is_null()
            )

        return project(F.when(self.applies_to(vector), vector.cast("array<double>")))


class _VectorBlocks:
    """Vectors checkpointed to shared storage as dense matrices, to avoid converting them on every pass."""

    def __init__(self, vectors_df: DataFrame, dimension: int, n_rows: int) -> None:
        def serialise_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                matrix = as_matrix(batch[0], dimension)
                blocks = np.array_split(matrix, matrix.size // BLOCK_VALUES + 1)
                yield pa.record_batch({"block": [block.tobytes() for block in blocks]})

        n_bytes = 8 * dimension * n_rows
        parallelism = min(
            core_count(vectors_df.sparkSession), n_bytes // LEAST_PARTITION_BYTES
        )
        blocks_df = reliable_checkpoint(
            vectors_df.mapInArrow(serialise_blocks, "block binary")
        )
        self._blocks = blocks_df.coalesce(
            max(-(-n_bytes // PARTITION_BYTES), parallelism)
        )
        self._dimension, self._n_rows, self._n_partitions = (
            dimension,
            n_rows,
            self._blocks.rdd.getNumPartitions(),
        )

    def average(self, block_sum_fn: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Sum ``block_sum_fn`` over all blocks in a single pass and divide by the row count."""
        dimension = self._dimension
        empty_result = np.asarray(block_sum_fn(np.empty((0, dimension))))

        def compute_partial_sums(batch: pa.RecordBatch) -> Vectors:
            for block in batch["block"]:
                yield 0, np.ravel(
                    block_sum_fn(
                        np.frombuffer(block.as_buffer()).reshape(-1, dimension)
                    )
                )

        total = aggregate_vectors(
            self._blocks,
            compute_partial_sums,
            self._n_partitions,
            empty_result.size,
            one_of_many=True,
        )[0]
        return total.reshape(empty_result.shape) / self._n_rows


def fit_whitening(
    df: DataFrame, vector: Column, n_components: int = 8
) -> WhiteningModel:
    """Fit the leading principal components of all valid vectors to double precision using Jacobi-Davidson.

    Vectors are excluded if they are null or empty, contain a null or non-finite value, or differ from the most common
    length. Duplicate rows are all counted. Fewer than ``n_components`` are returned if the covariance has lower rank,
    and none for an empty table or identical vectors. Repeated eigenvalues get an arbitrary orthonormal set of components
    from their eigenspace. Signs are chosen so that each component's largest-magnitude entry is positive.
    """
    dimension, n_rows = infer_dimension(df, vector)
    if not n_rows:
        return WhiteningModel(
            0, np.empty(0), np.empty((0, 0)), np.empty(0), 0.0, np.empty(0), 0.0
        )
    valid_df = df.where(is_valid_vector(vector) & (F.size(vector) == dimension)).select(
        vector.cast("array<double>")
    )
    blocks = _VectorBlocks(valid_df, dimension, n_rows)
    approx_mean = blocks.average(lambda block: block.sum(0))
    correction, mean_squares = blocks.average(
        lambda block: [
            (block - approx_mean).sum(0),
            np.square(block - approx_mean).sum(0),
        ]
    )
    mean = approx_mean + correction
    total_variance = (mean_squares - correction * correction).sum()

    def multiply_by_covariance(directions: np.ndarray) -> np.ndarray:
        return blocks.average(
            lambda block: (centred := block - mean).T @ (centred @ directions)
        )

    variances, components, residuals = largest_eigenpairs(
        multiply_by_covariance, dimension, n_components
    )
    has_variance = variances > MIN_VARIANCE * variances[0]
    signs = np.sign(
        np.take_along_axis(components, np.abs(components).argmax(0, keepdims=True), 0)
    )
    components = (components * signs)[:, has_variance]
    variances = variances[has_variance]
    scaled_components = components / np.sqrt(variances)
    covariance = blocks.average(
        lambda block: (whitened := (block - mean) @ scaled_components).T @ whitened
    )
    identity_error = float(np.abs(covariance - np.eye(len(variances))).max(initial=0))
    return WhiteningModel(
        n_rows,
        mean,
        components,
        variances,
        float(total_variance),
        residuals[has_variance],
        identity_error,
    )

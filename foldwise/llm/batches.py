"""Helpers for vectorised text processing inside Spark tasks, in batches of bounded byte size."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_BYTES = 2**20


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into consecutive slices whose total size, excluding the last item, is below ``limit``."""
    offsets = np.cumsum(sizes, dtype=np.int64) - sizes
    starts = np.flatnonzero(np.diff(offsets // limit, prepend=-1))
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(sizes)])
    )


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Return slices of about ``limit`` bytes each, without splitting any text."""
    return bounded_slices(pc.binary_length(texts).to_numpy(), limit)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def to_list_array(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Group consecutive ``values`` into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(np.cumulative_sum(lengths, include_initial=True), pa.int32()), values
    )


def sanitise_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD, as the vectorised code requires."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def apply_to_texts(
    func: Callable[[pa.Array], pa.Array],
    text: Column | str,
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF. It receives an array of complete texts and must return one value per text."""

    @F.arrow_udf(result_type)
    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(texts[batch_slice])
                for batch_slice in text_slices(texts, slice_bytes)
            ]
        )

    return apply_in_slices(sanitise_text(text))

"""Pre-filter a large table before a join to avoid shuffling rows that cannot match.

Uses a blocked Bloom filter (Putze et al., 2007) stored as a table: each join key sets a few bits in one 64-bit word,
and only non-zero words are stored. The table has at most one row per key and never more than ``N_WORDS``, so it is safe
to broadcast. The false positive rate is about 1 in 500 at 8 million keys and rises beyond; there are no false negatives.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.functions.sql import (
    with_derived_columns,
    format_column_list,
    to_aliased_columns,
    quoted,
)

N_WORDS = 2**21
BITS_PER_KEY = 5


def _with_bloom_bits(df: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright(_hash, {32 + 6 * i}) & 63))"
        for i in range(BITS_PER_KEY)
    )
    return with_derived_columns(
        with_derived_columns(df, _hash=f"xxhash64({format_column_list(join_keys)})"),
        _word=f"_hash & {N_WORDS - 1}",
        _bits=bitmask,
    )


def apply_bloom_filter(
    probe_df: DataFrame, build_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Keep ``probe_df`` rows whose ``join_keys`` occur in ``build_df``, plus a few false positives. Key types must match."""
    bloom_df = (
        _with_bloom_bits(build_df, join_keys)
        .groupBy("_word")
        .agg(*to_aliased_columns(_set="bit_or(_bits)"))
    )
    joined_df = _with_bloom_bits(probe_df, join_keys).join(
        F.broadcast(bloom_df), "_word"
    )
    return joined_df.where("_set & _bits = _bits").select(
        *map(quoted, probe_df.columns)
    )

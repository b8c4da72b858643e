"""Document fingerprinting with one-permutation MinHash.

Each shingle is hashed once; the hash selects a bin, and each bin keeps its minimum (Li, Owen and Zhang 2012).
An empty bin copies the first non-empty bin in its own random probe sequence (optimal densification,
Shrivastava 2017). Only the lowest bits of each bin are stored (b-bit MinHash, Li and König 2010), and the
similarity estimate corrects for the resulting random collisions. Copied values are rehashed with the destination
bin index; otherwise two short texts could collide in all their bins at once.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from foldwise.llm.batches import apply_to_texts, to_list_array
from foldwise.llm.expressions import array_sum
from foldwise.llm.words import mix64, split_words

EMPTY_BIN = 2**32


@dataclass(frozen=True)
class MinHash:
    """Computes fingerprints of ``n_bins`` bins with ``bits`` bits each, over shingles of lower-cased words."""

    n_bins: int = 256
    bits: int = 4
    shingle_words: int = 5
    seed: int = 42

    def __post_init__(self) -> None:
        if (
            self.bits not in (1, 2, 4, 8, 16, 32)
            or self.n_bins < 1
            or self.n_bins * self.bits % 64
        ):
            raise ValueError(
                "bits must divide 32, and the bins must fill whole 64-bit words"
            )

    def fingerprint(self, text: Column | str) -> Column:
        """Compute the fingerprint of the full text, packed into an array of 64-bit words. Requires no shuffle.

        A text with fewer words than a shingle counts as one shingle. Null, empty and blank texts share one fingerprint.
        """
        return apply_to_texts(
            partial(self._fingerprints, self._first_probes()), text, "array<long>"
        )

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Estimate the Jaccard similarity (0 to 1) from two fingerprints. Returns null if either is null."""
        low_bit_mask = F.lit(
            sum(1 << shift for shift in range(0, 64, self.bits))
            if self.bits > 1
            else -1
        )

        def count_mismatched_bins(left_word: Column, right_word: Column) -> Column:
            shifted = (
                F.shiftrightunsigned(left_word.bitwiseXOR(right_word), shift)
                for shift in range(self.bits)
            )
            return F.bit_count(
                reduce(lambda a, b: a.bitwiseOR(b), shifted).bitwiseAND(low_bit_mask)
            )

        mismatch_rate = (
            array_sum(F.zip_with(left, right, count_mismatched_bins)) / self.n_bins
        )
        estimate = 1 - mismatch_rate / (1 - 2.0**-self.bits)
        return F.when(estimate < 0, 0.0).otherwise(estimate)

    def probes(self, attempt: int) -> np.ndarray:
        """Return the bin that each empty bin probes on the given ``attempt``."""
        return (
            mix64(mix64(np.arange(self.n_bins) + (self.seed << 32)) + attempt)
            % self.n_bins
        ).astype(int)

    def bin_minima(self, texts: pa.Array) -> np.ndarray:
        """Return one row per text with the minimum 32-bit hash in each bin, or ``EMPTY_BIN`` if there is none."""
        words = split_words(pc.utf8_lower(texts))
        text_indices, hashes = words.windows(
            self.shingle_words, mix64(words.content_hashes() + self.seed)
        )
        bins = ((hashes >> 32) * self.n_bins >> 32).astype(np.int64)
        minima = np.full(len(texts) * self.n_bins, EMPTY_BIN, np.uint64)
        np.minimum.at(minima, text_indices * self.n_bins + bins, hashes % EMPTY_BIN)
        return minima.reshape(len(texts), self.n_bins)

    def _first_probes(self) -> np.ndarray:
        """Build the densification lookup table.

        Entry ``[j, i]`` is ``attempt * n_bins + j`` for the first attempt on which bin ``i`` probes bin ``j``. The
        minimum over the rows of a text's non-empty bins identifies every bin's source, however few bins are filled.
        """
        bins = np.arange(self.n_bins)
        table = np.full((self.n_bins, self.n_bins), -1, np.int32)
        table[bins, bins] = bins
        n_unset = table.size - self.n_bins
        for attempt in count(1):
            if not n_unset:
                return table
            sources = self.probes(attempt)
            is_new = table[sources, bins] < 0
            table[sources[is_new], bins[is_new]] = (
                attempt * self.n_bins + sources[is_new]
            )
            n_unset -= is_new.sum()

    def _fingerprints(self, probe_table: np.ndarray, texts: pa.Array) -> pa.Array:
        minima = self.bin_minima(texts)
        sources = (
            np.array(
                [
                    probe_table[is_filled].min(axis=0)
                    for is_filled in minima != EMPTY_BIN
                ]
            )
            % self.n_bins
        )
        rehashed = mix64(
            np.take_along_axis(minima, sources, 1)
            + np.arange(self.n_bins, dtype=np.uint64) * EMPTY_BIN
        )
        minima = np.where(minima == EMPTY_BIN, rehashed, minima)
        shifts = np.arange(0, 64, self.bits, dtype=np.uint64)
        packed = np.bitwise_or.reduce(
            (minima % 2**self.bits).reshape(-1, len(shifts)) << shifts, axis=1
        )
        return to_list_array(
            packed.view(np.int64), np.full(len(texts), self.n_bins // len(shifts))
        )


def hex_digits(word: Column | str) -> Column:
    """Format a 64-bit word as 16 lowercase hex digits."""
    return F.lower(F.lpad(F.hex(word), 16, "0"))


def as_hex(fingerprint: Column | str) -> Column:
    """Format a packed fingerprint as a single hex string."""
    return F.array_join(F.transform(fingerprint, hex_digits), "")

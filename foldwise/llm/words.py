"""Tokenise a batch of texts into flat arrays of words, lines and n-grams. Words are split on ASCII whitespace."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from foldwise.llm.batches import ranges

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 mixer, where every output bit depends on all input bits."""
    mixed = values.astype(np.uint64) + GOLDEN_GAMMA
    mixed = (mixed ^ mixed >> 30) * MIX_MULTIPLIERS[0]
    mixed = (mixed ^ mixed >> 27) * MIX_MULTIPLIERS[1]
    return mixed ^ mixed >> 31


@dataclass(frozen=True)
class Tokens:
    """Dictionary-encoded tokens in input order: token ``i`` is ``distinct[kind[i]]``, from text ``text_no[i]``."""

    n_texts: int
    text_no: np.ndarray
    kind: np.ndarray
    distinct: pa.Array

    @classmethod
    def of(cls, token_lists: pa.ListArray) -> Tokens:
        """Create an instance from one list of strings per text, dropping blank strings."""
        encoded = pc.dictionary_encode(token_lists.flatten())
        token_ids = encoded.indices.to_numpy()
        text_indices = pc.list_parent_indices(token_lists).to_numpy()
        is_non_blank = (
            pc.binary_length(pc.ascii_trim_whitespace(encoded.dictionary)).to_numpy()
            > 0
        )[token_ids]
        return cls(
            len(token_lists),
            text_indices[is_non_blank],
            token_ids[is_non_blank],
            encoded.dictionary,
        )

    def counts(self) -> np.ndarray:
        """Return the number of tokens in each text."""
        return np.bincount(self.text_no, minlength=self.n_texts)

    def total(self, token_values: pa.Array) -> np.ndarray:
        """Sum ``token_values``, one count or flag per distinct token, over the tokens of each text."""
        values = token_values.cast(pa.float64()).to_numpy()
        return np.bincount(self.text_no, values[self.kind], self.n_texts).astype(
            np.int64
        )

    def tallies(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, token ID and frequency of each text's distinct tokens, ordered by text."""
        pairs, frequencies = np.unique(
            self.text_no << 32 | self.kind, return_counts=True
        )
        return pairs >> 32, pairs & 0xFFFFFFFF, frequencies

    def content_hashes(self) -> np.ndarray:
        """Return a hash of each distinct token that is stable across tasks."""
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, np.asarray(self.distinct.cast(pa.binary()))),
            np.uint64,
        )

    def windows(self, width: int, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and hash of each n-gram of ``width`` tokens. Shorter or empty texts yield one padded n-gram."""
        counts = self.counts()
        padded_lengths = np.maximum(counts, width)
        start_offsets = np.cumsum(padded_lengths) - padded_lengths
        padded = np.zeros(padded_lengths.sum() + width, np.uint64)
        padded[ranges(start_offsets, counts)] = hashes[self.kind]
        window_hashes = np.zeros(padded_lengths.sum(), np.uint64)
        for position in range(width):
            window_hashes = (
                window_hashes * GOLDEN_GAMMA + padded[position : position - width]
            )
        n_windows = padded_lengths - width + 1
        return np.repeat(np.arange(self.n_texts), n_windows), mix64(
            window_hashes[ranges(start_offsets, n_windows)]
        )


def split_words(texts: pa.Array) -> Tokens:
    """Split texts into words on ASCII whitespace."""
    return Tokens.of(pc.ascii_split_whitespace(texts))


def split_lines(texts: pa.Array) -> Tokens:
    """Split texts into non-blank lines."""
    return Tokens.of(pc.split_pattern(texts, "\n"))

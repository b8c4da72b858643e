"""Byte-level BPE encoding and decoding with the ranks of a ``.tiktoken`` file.

Each task pre-tokenises its texts and packs the distinct pieces into padded matrices, one per length bucket.
Each iteration merges the leftmost lowest-rank pair in every row, compacts the row and looks up the two new
adjacent pairs in a hash table. Rows with no remaining merges are removed from the matrix.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Mapping
from dataclasses import dataclass
from os import PathLike
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from foldwise.llm.batches import apply_to_texts, to_list_array, bounded_slices, ranges
from foldwise.llm.words import GOLDEN_GAMMA

# Pre-tokenisation pattern used by the public 50,000-token byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
BUCKET_WIDTHS = (4, 6, 8, 10, 12, 16, 24, 32, 64, 128, 256, 512)
ID_BITS = 24
PADDING = 2**ID_BITS - 1
NO_MERGE = np.iinfo(np.int32).max
SLICE_BYTES = 2 * 2**20
SLICE_TOKENS = 2**19


def _hash_to_slots(keys: np.ndarray, n_slots: int) -> np.ndarray:
    return (keys.view(np.uint64) * GOLDEN_GAMMA >> (65 - n_slots.bit_length())).view(
        np.int64
    )


@dataclass(frozen=True)
class Vocabulary:
    """Tokens indexed by rank, and an open-addressing hash table mapping token pairs to their merge rank."""

    tokens: pa.BinaryArray
    byte_ids: np.ndarray
    slot_keys: np.ndarray
    slot_ranks: np.ndarray

    @classmethod
    def of(cls, ranks: Mapping[bytes, int]) -> Vocabulary:
        """Build a vocabulary that uses each token's rank as its id."""
        if (
            any(bytes([value]) not in ranks for value in range(256))
            or max(ranks.values()) >= PADDING
        ):
            raise ValueError(
                f"A vocabulary needs a token for every byte, and ranks below {PADDING}"
            )
        pairs = {
            ranks[token[:split_pos]] << ID_BITS | ranks[token[split_pos:]]: rank
            for token, rank in ranks.items()
            for split_pos in range(1, len(token))
            if token[:split_pos] in ranks and token[split_pos:] in ranks
        }
        n_slots = 4 << len(pairs).bit_length()
        slot_keys = np.full(n_slots, -1, np.int64)
        slot_ranks = np.full(n_slots, NO_MERGE, np.int32)
        for slot, (key, rank) in zip(
            _hash_to_slots(np.fromiter(pairs, np.int64), n_slots).tolist(),
            pairs.items(),
        ):
            while slot_keys[slot] >= 0:
                slot = (slot + 1) % n_slots
            slot_keys[slot], slot_ranks[slot] = key, rank
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        tokens = pa.array(
            [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)],
            pa.binary(),
        )
        return cls(
            tokens,
            np.array([ranks[bytes([value])] for value in range(256)], np.int32),
            slot_keys,
            slot_ranks,
        )

    @classmethod
    def read(cls, path: str | PathLike) -> Vocabulary:
        """Read a rank file with one Base64-encoded token and its rank per line."""
        lines = map(bytes.split, Path(path).read_bytes().strip().splitlines())
        return cls.of({base64.b64decode(token): int(rank) for token, rank in lines})

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each token pair, or ``NO_MERGE`` if the pair cannot be merged."""
        keys = (left.astype(np.int64) << ID_BITS | right).ravel()
        slots = _hash_to_slots(keys, len(self.slot_keys))
        probed_keys = self.slot_keys[slots]
        pending = np.flatnonzero((probed_keys != keys) & (probed_keys >= 0))
        while len(pending):
            slots[pending] = (slots[pending] + 1) % len(self.slot_keys)
            probed_keys = self.slot_keys[slots[pending]]
            pending = pending[(probed_keys != keys[pending]) & (probed_keys >= 0)]
        return self.slot_ranks[slots].reshape(left.shape)

    def _merge_rows(self, ids: np.ndarray) -> np.ndarray:
        """Apply BPE merges to each row until none remain. The first and last columns must be padding."""
        merged, row_no = np.full_like(ids, PADDING), np.arange(len(ids))
        ranks = self.pair_ranks(ids[:, :-1], ids[:, 1:])
        while len(row_no):
            merge_pos = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(merge_pos)), merge_pos]
            can_merge = min_ranks != NO_MERGE
            merged[row_no[~can_merge], : ids.shape[1]] = ids[~can_merge]
            row_no, ids, ranks, merge_pos, min_ranks = (
                values[can_merge]
                for values in (row_no, ids, ranks, merge_pos, min_ranks)
            )

            rows = np.arange(len(merge_pos))
            is_before_merge = np.arange(ranks.shape[1]) < merge_pos[:, None]
            ids = np.where(is_before_merge, ids[:, :-1], ids[:, 1:])
            ranks = np.where(is_before_merge[:, :-1], ranks[:, :-1], ranks[:, 1:])
            ids[rows, merge_pos] = min_ranks
            ranks[rows, merge_pos - 1] = self.pair_ranks(
                ids[rows, merge_pos - 1], min_ranks
            )
            ranks[rows, merge_pos] = self.pair_ranks(
                min_ranks, ids[rows, merge_pos + 1]
            )
        return merged

    def _encode_bucket(self, pieces: pa.Array, width: int) -> pa.ListArray:
        lengths = pc.binary_length(pieces).to_numpy()
        ids = np.full((len(pieces), width + 2), PADDING, np.int32)
        content = np.frombuffer(pieces.buffers()[2], np.uint8, lengths.sum())
        np.put(
            ids,
            ranges(np.arange(len(pieces)) * (width + 2) + 1, lengths),
            self.byte_ids[content],
        )
        merged = self._merge_rows(ids)
        return to_list_array(merged[merged != PADDING], (merged != PADDING).sum(axis=1))

    def encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Encode each piece as token ids. A piece already in the vocabulary maps directly to its id."""
        direct_ids = pc.index_in(pieces, self.tokens).fill_null(-1).to_numpy()
        buckets = np.where(
            direct_ids >= 0,
            -1,
            np.searchsorted(BUCKET_WIDTHS, pc.binary_length(pieces)),
        )
        encoded = [
            to_list_array(
                direct_ids[direct_ids >= 0], np.ones((direct_ids >= 0).sum(), int)
            )
        ]
        for bucket in np.unique(buckets[buckets >= 0]):
            bucket_pieces = pieces.filter(buckets == bucket)
            if bucket < len(BUCKET_WIDTHS):
                encoded.append(
                    self._encode_bucket(bucket_pieces, BUCKET_WIDTHS[bucket])
                )
            else:
                ranks = {
                    token: rank for rank, token in enumerate(np.asarray(self.tokens))
                }
                encoded.append(
                    pa.array(
                        [
                            _merge_long_piece(piece, ranks)
                            for piece in np.asarray(bucket_pieces)
                        ],
                        encoded[0].type,
                    )
                )
        return pa.concat_arrays(encoded).take(
            np.argsort(np.argsort(buckets, kind="stable"))
        )


def _merge_long_piece(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Encode a long piece with a heap, which preserves the matrix method's merge order without its quadratic cost."""
    size = len(piece)
    token_ends = list(range(1, size + 1))
    prev_starts = list(range(-1, size))
    heap = [
        (ranks[piece[pos : pos + 2]], pos, pos + 2)
        for pos in range(size - 1)
        if piece[pos : pos + 2] in ranks
    ]
    heapq.heapify(heap)
    while heap:
        _, start, end = heapq.heappop(heap)
        middle = token_ends[start]
        if not 0 < middle < size or token_ends[middle] != end:
            continue
        token_ends[start], token_ends[middle], prev_starts[end] = end, 0, start
        for pair_start, pair_end in (
            (prev_starts[start], end),
            (start, token_ends[end] if end < size else -1),
        ):
            if 0 <= pair_start < pair_end and piece[pair_start:pair_end] in ranks:
                heapq.heappush(
                    heap, (ranks[piece[pair_start:pair_end]], pair_start, pair_end)
                )
    return [ranks[piece[start:end]] for start, end in enumerate(token_ends) if end]


def _concat_list_groups(lists: pa.ListArray, group_offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between consecutive ``group_offsets`` into one list per group."""
    return pa.ListArray.from_arrays(lists.offsets.take(group_offsets), lists.values)


def _encode_texts(texts: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    """Encode texts. No piece has a space after a visible character, so the regex only runs on distinct words."""
    texts = pa.concat_arrays([texts])
    text_offsets = np.cumulative_sum(
        pc.binary_length(texts).to_numpy(), include_initial=True
    )
    content = np.frombuffer(texts.buffers()[2], np.uint8, text_offsets[-1])
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[1:-1] = (content[1:] == ord(" ")) & (
        content[:-1].view(np.int8) > ord(" ")
    )
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    words = pc.dictionary_encode(
        pa.StringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), texts.buffers()[2]
        )
    )

    split = regex.compile(SPLIT_PATTERN).findall
    pieces = pa.array(
        map(split, np.asarray(words.dictionary)),
        pa.list_(pa.binary()),
        size=len(words.dictionary),
    )
    distinct_pieces = pc.dictionary_encode(pieces.values)
    ids_per_word = _concat_list_groups(
        vocabulary.encode_pieces(distinct_pieces.dictionary).take(
            distinct_pieces.indices
        ),
        pieces.offsets,
    )
    return _concat_list_groups(
        ids_per_word.take(words.indices), np.searchsorted(word_offsets, text_offsets)
    )


class Tokenizer:
    """Column functions to encode text and decode token ids. Neither shuffles; the vocabulary is broadcast once."""

    def __init__(self, spark: SparkSession, vocabulary: Vocabulary) -> None:
        # Broadcast plain arrays so executors can unpickle them without this package installed.
        self.arrays = spark.sparkContext.broadcast(vars(vocabulary))

    def encode(self, text: Column | str) -> Column:
        """Encode text as token ids. Null or empty text gives an empty array; special tokens are treated as plain text."""
        vocab_broadcast = self.arrays

        def encode_texts(texts: pa.Array) -> pa.Array:
            return _encode_texts(texts, Vocabulary(**vocab_broadcast.value))

        # Wrap the UDF in an expression, or Spark would re-evaluate it for each Python UDF that reads the ids.
        return F.coalesce(
            apply_to_texts(encode_texts, text, "array<int>", SLICE_BYTES), F.array()
        )

    def decode(self, token_ids: Column | str) -> Column:
        """Decode token ids to bytes, which may end with an incomplete UTF-8 character.

        A null array decodes to empty bytes. An array containing a null or unknown id decodes to null.
        """
        vocab_broadcast = self.arrays

        def decode_lists(id_lists: pa.Array) -> pa.Array:
            tokens = vocab_broadcast.value["tokens"]
            ids = id_lists.flatten().fill_null(-1).to_numpy()
            masked_ids = pa.array(ids, mask=(ids < 0) | (ids >= len(tokens)))
            return pc.binary_join(
                to_list_array(
                    tokens.take(masked_ids), id_lists.value_lengths().to_numpy()
                ),
                b"",
            )

        @F.arrow_udf("binary")
        def decode_ids(id_lists: pa.Array) -> pa.Array:
            slices = bounded_slices(id_lists.value_lengths().to_numpy(), SLICE_TOKENS)
            return pa.concat_arrays(
                [decode_lists(id_lists[batch_slice]) for batch_slice in slices]
            )

        return decode_ids(F.coalesce(token_ids, F.array()))

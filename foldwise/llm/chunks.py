"""Passage-level deduplication using content-defined chunking.

A rolling gear hash is computed over the bytes of each text, and a chunk starts wherever the hash is the minimum
within ``radius`` bytes. Boundaries depend only on nearby bytes, so an insertion affects only nearby boundaries.
Chunks are then deduplicated by digest. Small chunks locate passage boundaries precisely, but most short phrases
recur in a large corpus, so each chunk is hashed together with as many following chunks as are needed to
reach ``min_bytes``. With ``min_bytes=1``, each chunk is hashed individually.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldwise.llm.batches import sanitise_text, text_slices
from foldwise.llm.expressions import array_sum, let
from foldwise.llm.words import mix64

RADIUS = 20
MIN_BYTES = 100
GEAR_WINDOW = 16
GEAR = mix64(np.arange(256)).astype(np.uint16)

# A byte that never occurs in UTF-8, and hash penalties for boundaries that would split a word or a character.
PADDING_BYTE = b"\xff"
MID_WORD_PENALTY = 2**16
MID_CHARACTER_PENALTY = 2**17


def gear_hashes(content: np.ndarray) -> np.ndarray:
    """Compute the rolling hash ``h = 2 * h + GEAR[byte]`` at each byte. At 16 bits, it covers the last 16 bytes."""
    hashes, window_size = GEAR.take(content), 1
    while window_size < GEAR_WINDOW:
        hashes[window_size:] += hashes[:-window_size] << window_size
        window_size *= 2
    return hashes


def _local_minima(values: np.ndarray, radius: int) -> np.ndarray:
    """Return the indices whose value is the minimum within ``radius`` positions on either side."""
    window_min, window_size = values, 1
    while window_size < radius:
        step = min(window_size, radius - window_size)
        window_min = np.minimum(window_min[:-step], window_min[step:])
        window_size = window_size + step
    interior = values[radius:-radius]
    return radius + np.flatnonzero(
        (interior <= window_min[: len(interior)])
        & (interior <= window_min[radius + 1 :])
    )


def _find_chunk_boundaries(content: np.ndarray, radius: int) -> np.ndarray:
    """Return chunk start offsets, preferring positions after whitespace and never splitting a character."""
    scores = gear_hashes(content)[:-1].astype(np.uint32)
    scores += (content[:-1] > ord(" ")) * np.uint32(MID_WORD_PENALTY)
    scores += (
        (content[1:] >> 6 == 2) | (content[1:] == ord(PADDING_BYTE))
    ) * np.uint32(MID_CHARACTER_PENALTY)
    minima = _local_minima(scores, radius)
    minima = minima[scores[minima] < MID_CHARACTER_PENALTY]

    # Periodic text produces runs of tied minima; split each run once per typical chunk length.
    is_run_start = np.diff(minima, prepend=-radius) > radius
    strides = (minima - np.maximum.accumulate(minima * is_run_start)) // (2 * radius)
    return minima[is_run_start | (np.diff(strides, prepend=0) > 0)] + 1


def digest_chunks(
    texts: pa.Array, radius: int = RADIUS, min_bytes: int = MIN_BYTES
) -> pa.Table:
    """Return each chunk's ``text_no``, byte range (``start``, ``end``) and 128-bit digest (``high``, ``low``)."""
    padding = PADDING_BYTE * (radius + GEAR_WINDOW + 1)
    lengths = pc.binary_length(texts).to_numpy()
    content = padding.join([b"", *np.asarray(texts.cast(pa.binary())), b""])
    text_ends = np.cumsum(lengths + len(padding))
    text_starts = text_ends - lengths
    boundaries = np.unique(
        np.concatenate(
            [
                _find_chunk_boundaries(np.frombuffer(content, np.uint8), radius),
                text_starts,
                text_ends,
            ]
        )
    )

    # A text's trailing chunks have too few successors to reach min_bytes, so extend the final one backwards.
    forward_starts = boundaries[boundaries + min_bytes <= boundaries[-1]]
    backward_starts = boundaries[
        np.searchsorted(
            boundaries, text_ends[lengths >= min_bytes] - min_bytes, "right"
        )
        - 1
    ]
    forward_ends = boundaries[np.searchsorted(boundaries, forward_starts + min_bytes)]
    backward_ends = text_ends[lengths >= min_bytes]
    is_new = (
        forward_ends[np.searchsorted(forward_starts, backward_starts)] != backward_ends
    )
    starts, ends = np.append(forward_starts, backward_starts[is_new]), np.append(
        forward_ends, backward_ends[is_new]
    )
    text_no = np.searchsorted(text_ends, starts)
    text_no, starts, ends = (
        values[ends <= text_ends[text_no]] for values in (text_no, starts, ends)
    )

    digests = b"".join(
        [
            xxhash.xxh3_128_digest(content[a:b])
            for a, b in zip(starts.tolist(), ends.tolist())
        ]
    )
    high, low = np.frombuffer(digests, "<i8").reshape(-1, 2).T
    start, end = (
        (values - text_starts[text_no]).astype(np.int32) for values in (starts, ends)
    )
    return pa.table(
        {"text_no": text_no, "start": start, "end": end, "high": high, "low": low}
    )


def _flag_duplicate_chunks(chunks: pa.Table) -> pa.Table:
    """Add ``is_seen``, which flags chunks whose digest has an earlier occurrence within this batch."""
    high = chunks["high"].to_numpy()
    sorted_high = np.sort(high)
    candidates = np.flatnonzero(
        pc.is_in(high, pa.array(sorted_high[1:][sorted_high[1:] == sorted_high[:-1]]))
    )
    sort_keys = [chunks[name].to_numpy() for name in ("start", "doc_id", "low", "high")]
    candidates = candidates[np.lexsort([key[candidates] for key in sort_keys])]
    start, doc_id, low, high = (
        key[candidates[1:]] == key[candidates[:-1]] for key in sort_keys
    )
    is_seen = np.zeros(len(chunks), bool)
    is_seen[candidates[1:]] = high & low & ~(doc_id & start)
    return chunks.append_column("is_seen", pa.array(is_seen))


def find_duplicate_spans(
    docs: DataFrame, radius: int = RADIUS, min_bytes: int = MIN_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and ``spans``, the disjoint byte ranges that duplicate earlier corpus content.

    Occurrences are ordered by ``doc_id``, then offset. Only digests and positions are shuffled. Duplicates within a
    batch are flagged locally to limit skew: even the most frequent digest sends one row per batch to its shared key.
    """
    if radius < 1 or min_bytes < 1:
        raise ValueError("radius and min_bytes must be positive")

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tables = []
            for batch_slice in text_slices(batch["text"]):
                chunks = digest_chunks(batch["text"][batch_slice], radius, min_bytes)
                for name in ("doc_id", "text_hash"):
                    chunks = chunks.append_column(
                        name, batch[name][batch_slice].take(chunks["text_no"])
                    )
                tables.append(chunks.drop_columns("text_no"))
            yield from _flag_duplicate_chunks(pa.concat_tables(tables)).to_batches()

    texts_df = docs.select(
        F.col("doc_id").cast("long"),
        F.hash("text").alias("text_hash"),
        sanitise_text("text").alias("text"),
    )
    chunks_df = texts_df.where("doc_id IS NOT NULL").mapInArrow(
        chunk_partition,
        "start int, end int, high long, low long, doc_id long, text_hash int, is_seen boolean",
    )
    digest_window = Window.partitionBy(
        "high", "low", F.when(F.col("is_seen"), F.col("doc_id"))
    )
    ranked_df = chunks_df.withColumn(
        "rank", F.rank().over(digest_window.orderBy("doc_id", "start"))
    )
    duplicates_by_doc = ranked_df.where("is_seen OR rank > 1").groupBy(
        "doc_id", "text_hash"
    )
    return duplicates_by_doc.agg(
        let(F.sort_array(F.collect_list(F.struct("start", "end"))), _merge_spans).alias(
            "spans"
        )
    )


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. Both their starts and their ends must be sorted."""
    first_spans = F.filter(
        spans, lambda span, i: (i == 0) | (F.get(spans, i - 1).end < span.start)
    )
    last_spans = F.filter(
        spans,
        lambda span, i: (i == F.size(spans) - 1)
        | (F.get(spans, i + 1).start > span.end),
    )
    return F.zip_with(
        first_spans, last_spans, lambda first, last: first.withField("end", last.end)
    )


def _remove_spans(content: Column, spans: Column) -> Column:
    """Remove the spans from binary ``content`` and return the remainder as a string."""
    starts = F.array_prepend(spans.end, 0)
    ends = F.array_append(spans.start, F.length(content))
    segments = F.zip_with(
        starts,
        ends,
        lambda start, end: content.substr(start + 1, end - start).cast("string"),
    )
    return F.array_join(segments, "")


def remove_duplicate_spans(
    docs: DataFrame, radius: int = RADIUS, min_bytes: int = MIN_BYTES
) -> DataFrame:
    """Remove duplicate passages from ``text`` and add ``removed_spans`` and ``removed_bytes``, keeping all rows.

    The first occurrence of a passage is kept. Chunks are about ``2 * radius`` bytes; about one chunk remains at
    each edge of a removed passage, and nothing shorter than ``min_bytes`` is ever removed. Spans are UTF-8 byte
    offsets into the original text, end exclusive. Null texts and rows without a ``doc_id`` are unchanged, and
    each copy of a duplicated row gets the same result as if the row appeared once.
    """
    keyed_df = docs.select(
        "doc_id", F.hash("text").alias("text_hash"), F.struct("*").alias("row")
    )
    joined_df = keyed_df.join(
        find_duplicate_spans(docs, radius, min_bytes), ["doc_id", "text_hash"], "left"
    )
    row = F.col("row")
    spans = F.coalesce("spans", F.array())
    deduplicated_text = let(
        sanitise_text(row.text).cast("binary"),
        lambda content: _remove_spans(content, spans),
    )
    return joined_df.select(
        row.withField(
            "text", F.when(F.size(spans) > 0, deduplicated_text).otherwise(row.text)
        )
        .withField("removed_spans", spans)
        .withField(
            "removed_bytes",
            array_sum(F.transform(spans, lambda span: span.end - span.start)),
        )
        .alias("row")
    ).select("row.*")

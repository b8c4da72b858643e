"""SimHash near-duplicate detection: fingerprint documents, cluster them and deduplicate the corpus."""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldwise.llm.batches import apply_to_texts
from foldwise.llm.components import connected_components
from foldwise.llm.joins import salted_lookup
from foldwise.llm.pigeonhole import N_BITS, find_near_duplicate_edges
from foldwise.runtime import reliable_checkpoint

HASH_SEED = 42
SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SHINGLE_BATCH_SIZE = 2**16 - 1


def _simhash_text(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(HASH_SEED)),
        "<u8",
    )
    bit_counts = np.zeros(N_BITS, np.int64)
    for start in range(0, len(hashes), SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, N_BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash fingerprint of a text as a long.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's word shingles. Only ASCII letters
    are lowercased, and every occurrence of a shingle counts. A text with fewer than ``shingle_words`` words forms a
    single shingle; a null or blank text has fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        contents = np.asarray(texts.cast(pa.binary()))
        return pa.array(
            [_simhash_text(content, shingle_words) for content in contents], pa.int64()
        )

    return apply_to_texts(compute_fingerprints, text, "long")


def _document_key() -> Column:
    """Build a key that sorts documents by id, nulls last, and distinguishes different texts that share an id."""
    return F.struct(
        F.isnull("doc_id").alias("lacks_id"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
    )


def _fingerprint_rows(docs: DataFrame, shingle_words: int) -> DataFrame:
    return reliable_checkpoint(
        docs.select(
            _document_key().alias("identity"),
            simhash("text", shingle_words).alias("fingerprint"),
        )
    )


def _cluster_fingerprints(rows: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct ``fingerprint`` with its smallest document key (``identity``) and component ``root``."""
    fingerprints = reliable_checkpoint(
        rows.groupBy("fingerprint").agg(F.min("identity").alias("identity"))
    )
    roots = connected_components(
        find_near_duplicate_edges(fingerprints, max_distance)
    ).toDF("fingerprint", "root")
    return fingerprints.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each input row's ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in its group).

    Groups are the connected components formed by linking fingerprints within Hamming distance ``max_distance``.
    The search is exact, runs on distinct fingerprints and never shuffles texts. Rows with a null id are grouped
    like any others; a group containing only such rows has a null ``component_id``.
    """
    rows = _fingerprint_rows(docs, shingle_words)
    clusters = reliable_checkpoint(_cluster_fingerprints(rows, max_distance))
    component_ids = clusters.groupBy("root").agg(
        F.min("identity.doc_id").alias("component_id")
    )
    lookup = salted_lookup(
        clusters.drop("identity"), component_ids, "root", spread_by="fingerprint"
    )
    grouped = salted_lookup(
        rows.select("identity.doc_id", "fingerprint"),
        lookup,
        "fingerprint",
        spread_by="doc_id",
    )
    return grouped.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, the one with the smallest ``doc_id``, with all its columns.

    Exact duplicates are ranked before the join so that each task can drop them locally before any text is shuffled.
    """
    clusters = _cluster_fingerprints(
        _fingerprint_rows(docs, shingle_words), max_distance
    )
    min_keys = clusters.groupBy("root").agg(F.min("identity").alias("identity"))
    rows = docs.select(_document_key().alias("identity"), F.struct("*").alias("row"))
    row_num = F.row_number().over(Window.partitionBy("identity").orderBy("identity"))
    return (
        rows.withColumn("copy_no", row_num)
        .where("copy_no = 1")
        .join(min_keys, "identity", "semi")
        .select("row.*")
    )

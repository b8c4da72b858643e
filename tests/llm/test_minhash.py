"""MinHash fingerprints match a reference implementation, and their similarity estimates the Jaccard similarity."""

from itertools import count

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from foldwise.llm.jobs import document_fingerprints
from foldwise.llm.minhash import EMPTY_BIN, MinHash
from foldwise.llm.words import mix64
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    generate_text,
    with_conflicting_columns,
    split_words,
)


def jaccard(left: str, right: str) -> float:
    a, b = (
        set(zip(*(split_words(text.lower())[i:] for i in range(5))))
        for text in (left, right)
    )
    return len(a & b) / len(a | b)


def test_densification_fills_empty_bins_from_first_non_empty_probe(odd_docs):
    minhash = MinHash(n_bins=64, bits=8)
    for row in collect_sorted_by_id(
        odd_docs.select("doc_id", "text", minhash.fingerprint("text").alias("packed"))
    ):
        (minima,) = minhash.bin_minima(pa.array([row.text or ""]))
        dense = minima.copy()
        for attempt in count(1):
            if EMPTY_BIN not in dense:
                break
            dense = np.where(dense == EMPTY_BIN, minima[minhash.probes(attempt)], dense)
        dense = np.where(
            minima == EMPTY_BIN,
            mix64(dense + (np.arange(64, dtype=np.uint64) << 32)),
            dense,
        )
        assert np.array(row.packed, "<i8").tobytes() == dense.astype(np.uint8).tobytes()


@pytest.mark.parametrize("bits, spread", [(1, 0.08), (4, 0.05), (32, 0.05)])
def test_similarity_estimate_is_unbiased_for_short_and_long_texts(spark, bits, spread):
    pairs = []
    for seed in range(300):
        size = (20, 100, 2000)[seed % 3]
        shared = generate_text(seed, size)
        prefix = generate_text(seed + 5000, seed % 7 * size // 6)
        suffix = generate_text(-seed - 1000, size // 4)
        pairs.append((f"{shared} {suffix}", f"{prefix} {shared}"))
    minhash = MinHash(bits=bits)
    pairs_df = spark.createDataFrame(pairs, "one string, other string")
    estimates = pairs_df.select(
        minhash.likeness(minhash.fingerprint("one"), minhash.fingerprint("other"))
    ).collect()
    errors = np.ravel(estimates) - [jaccard(*pair) for pair in pairs]
    assert abs(errors.mean()) < 0.01 and errors.std() < spread


def test_identical_texts_have_identical_fingerprints_across_partitions(
    spark, odd_docs, as_folder
):
    input_dir = as_folder(
        documents=with_conflicting_columns(
            odd_docs.union(odd_docs), "fingerprint"
        ).repartition(5)
    )
    rows = collect_sorted_by_id(document_fingerprints(spark, input_dir))
    fingerprints = [row.fingerprint for row in rows[::2]]
    assert rows[::2] == rows[1::2] and {
        len(fingerprint) for fingerprint in fingerprints
    } == {256}
    assert (
        fingerprints[0] == fingerprints[1] == fingerprints[2]
        and fingerprints[9] == fingerprints[10]
        and len(set(fingerprints)) == len(EDGE_CASE_TEXTS) - 3
    )


def test_handles_empty_input_and_rejects_invalid_bits(no_docs):
    assert no_docs.select(MinHash().fingerprint("text")).collect() == []
    with pytest.raises(ValueError, match="bits"):
        MinHash(bits=3)


def splitmix64(value: int) -> int:
    value = (value + 0x9E3779B97F4A7C15) % 2**64
    value = (value ^ value >> 30) * 0xBF58476D1CE4E5B9 % 2**64
    value = (value ^ value >> 27) * 0x94D049BB133111EB % 2**64
    return value ^ value >> 31


def test_bin_minima_match_reference_one_permutation_hashing():
    texts = ["", "One", "two Words", generate_text(0, 30), generate_text(1, 2000)]
    for text, minima in zip(texts, MinHash(n_bins=64).bin_minima(pa.array(texts))):
        hashes = [
            splitmix64(xxhash.xxh3_64_intdigest(word.encode()) + 42)
            for word in split_words(text.lower())
        ]
        hashes, expected = hashes + [0] * (5 - len(hashes)), [EMPTY_BIN] * 64
        for shingle in zip(*(hashes[i:] for i in range(5))):
            shingle_hash = splitmix64(
                sum(
                    word * 0x9E3779B97F4A7C15 ** (4 - i)
                    for i, word in enumerate(shingle)
                )
            )
            expected[shingle_hash >> 58] = min(
                expected[shingle_hash >> 58], shingle_hash % 2**32
            )
        assert minima.tolist() == expected

"""Tests that passage deduplication removes repeats at any offset and preserves first occurrences and other text."""

import numpy as np
import pyarrow as pa

from foldwise.llm.chunks import (
    GEAR,
    MIN_BYTES,
    RADIUS,
    digest_chunks,
    gear_hashes,
    remove_duplicate_spans,
)
from foldwise.llm.jobs import deduplicated_passages
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import load


def reference_removed_offsets(texts: list[str | None]) -> list[set[int]]:
    """Return each text's byte offsets covered by chunks already seen in a sequential scan of the corpus."""
    seen, removed_offsets = set(), []
    for text in texts:
        content, offsets = (text or "").encode(), set()
        for chunk in digest_chunks(pa.array([text or ""])).sort_by("start").to_pylist():
            chunk_bytes = content[chunk["start"] : chunk["end"]]
            assert len(chunk_bytes) >= MIN_BYTES
            if chunk_bytes in seen:
                offsets.update(range(chunk["start"], chunk["end"]))
            seen.add(chunk_bytes)
        removed_offsets.append(offsets)
    return removed_offsets


def assert_matches_reference(rows: list, texts: list[str | None]) -> None:
    for row, text, removed_offsets in zip(
        rows, texts, reference_removed_offsets(texts), strict=True
    ):
        assert [
            offset for start, end in row.removed_spans for offset in range(start, end)
        ] == sorted(removed_offsets)
        assert row.removed_bytes == len(removed_offsets)
        assert row.text == (
            text
            and bytes(
                byte
                for offset, byte in enumerate(text.encode())
                if offset not in removed_offsets
            ).decode()
        )


def test_gear_hashes_match_reference_rolling_hash():
    content = np.frombuffer(generate_text(0, 40).encode(), np.uint8)
    expected = [0]
    for byte in content:
        expected.append((2 * expected[-1] + int(GEAR[byte])) % 2**16)
    assert gear_hashes(content).tolist() == expected[1:]


def test_chunks_partition_text_and_insertion_changes_only_adjacent_chunks():
    text = generate_text(0, 2000)
    before, after = (
        digest_chunks(pa.array([variant]), min_bytes=1)
        for variant in (text, f"{text[:5000]}!{text[5000:]}")
    )
    assert [0, *before["end"].to_pylist()] == [
        *before["start"].to_pylist(),
        len(text.encode()),
    ]
    assert (
        len(before) > 200
        and len(set(before["high"].to_pylist()) - set(after["high"].to_pylist())) <= 3
    )


def test_deduplicates_passages_over_fifty_words_but_not_short_phrases(spark):
    passages = [generate_text(seed, 51) for seed in range(200)]
    notice = "Licensed under the terms that are stated in the file beside this one."
    texts = [
        f"{generate_text(1000 + i, i % 37)} {passages[i % 200]} {generate_text(2000 + i, 30)} {notice}"
        for i in range(600)
    ]
    rows = collect_sorted_by_id(remove_duplicate_spans(documents(spark, texts)))
    assert [row.text for row in rows[:200]] == texts[:200]
    assert all(
        row.removed_bytes >= MIN_BYTES and row.text.endswith(notice)
        for row in rows[200:]
    )


def test_handles_edge_case_and_periodic_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[:-1],
        "la " * 400,
        "tra " + "la " * 100,
        EDGE_CASE_TEXTS[-1][500_000:510_000],
    ]
    rows = collect_sorted_by_id(
        remove_duplicate_spans(documents(spark, texts).repartition(4))
    )
    assert_matches_reference(rows, texts)
    assert (
        rows[10].text == "" and max(len(row.text) for row in rows[-3:]) < 3 * MIN_BYTES
    )


def test_job_matches_reference_on_sample_corpus(spark, sample_dir):
    texts = list(load(sample_dir, "documents").sort_values("doc_id").text)
    assert_matches_reference(
        collect_sorted_by_id(deduplicated_passages(spark, sample_dir)), texts
    )


def test_handles_duplicate_rows_null_ids_and_extra_columns(spark, no_docs):
    text = generate_text(0, 100)
    other_text = generate_text(1, 100)
    docs = with_conflicting_columns(
        documents(spark, [text] * 4 + [other_text, text], [1, 1, 2, 2, 2, None]),
        "spans",
        "removed_bytes",
    )
    deduplicated_df = remove_duplicate_spans(docs.coalesce(1))
    assert deduplicated_df.columns == [*docs.columns, "removed_spans"]
    assert sorted(
        (row.doc_id or 9, row.text, row.spans) for row in deduplicated_df.collect()
    ) == [
        (doc_id, expected_text, "mine")
        for doc_id, expected_text in [
            (1, text),
            (1, text),
            (2, ""),
            (2, ""),
            (2, other_text),
            (9, text),
        ]
    ]
    assert remove_duplicate_spans(no_docs).collect() == []


def test_chunks_start_at_rolling_hash_local_minima():
    for seed in range(5):
        content, rolling_hash, scores = generate_text(seed, 300).encode(), 0, []
        for byte in b"\xff" * 16 + content[:-1]:
            rolling_hash = (2 * rolling_hash + int(GEAR[byte])) % 2**16
            scores.append((byte not in b" \n", rolling_hash))
        scores = scores[16:]
        is_local_min = [
            score == min(scores[max(offset - RADIUS, 0) : offset + RADIUS + 1])
            for offset, score in enumerate(scores)
        ]
        boundaries = [
            0,
            *(offset + 1 for offset, is_min in enumerate(is_local_min) if is_min),
            len(content),
        ]
        starts = [
            boundary for boundary in boundaries if boundary + MIN_BYTES <= len(content)
        ]
        expected = {
            (
                start,
                next(
                    boundary for boundary in boundaries if boundary >= start + MIN_BYTES
                ),
            )
            for start in starts
        }
        chunks = digest_chunks(pa.array([content.decode()])).to_pylist()
        assert {(chunk["start"], chunk["end"]) for chunk in chunks} == expected | {
            (starts[-1], len(content))
        }

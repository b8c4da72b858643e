"""Tests that BPE encoding matches tiktoken and that decoding round-trips the text."""

import base64
import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from foldwise.llm.bpe import SPLIT_PATTERN, Vocabulary
from foldwise.llm.corpus import RANK_FILE, load_tokenizer
from foldwise.llm.jobs import token_digests
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    sha256,
    with_conflicting_columns,
)

BYTE_RANKS = {bytes([value]): value for value in range(256)}


def make_tiktoken_encoding(
    ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN
) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def load_rank_file(name: str) -> tuple[str, tiktoken.Encoding]:
    path = Path(os.environ["TOKENIZER_DIR"], name)
    lines = map(bytes.split, path.read_bytes().splitlines())
    return str(path), make_tiktoken_encoding(
        {base64.b64decode(token): int(rank) for token, rank in lines}
    )


@pytest.mark.parametrize("name", [RANK_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_token_ids_match_tiktoken(spark, name):
    rng, (path, reference) = random.Random(0), load_rank_file(name)
    texts = [
        "it's <|endoftext|> they'LL  go\r\n\r\n  12345678 ",
        "".join(f"a{chr(code)} {chr(code)}  {chr(code)}'s" for code in range(0x500)),
        " " * 2000 + "=" * 511 + " " + "-" * 512 + "\n" * 513,
        "".join(rng.choices("etaoinshr", k=100_000)),
        *(
            "".join(rng.choices("ab é\n'st1.😀", k=rng.randrange(60)))
            for _ in range(500)
        ),
    ]
    tokenizer = load_tokenizer(spark, path)
    encoded = documents(spark, texts).withColumn("ids", tokenizer.encode("text"))
    for row in encoded.withColumn("decoded", tokenizer.decode("ids")).collect():
        assert (
            row.ids == reference.encode_ordinary(row.text)
            and row.decoded == row.text.encode()
        )


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=20),
    st.lists(st.text("ab", min_size=1, max_size=40), min_size=1, max_size=8),
)
def test_ties_merge_leftmost_for_arbitrary_ranks(tokens, pieces):
    ranks = BYTE_RANKS | {
        token.encode(): rank for rank, token in enumerate(tokens, 256)
    }
    pieces = [*pieces, pieces[0] * (600 // len(pieces[0]))]
    encoded = Vocabulary.of(ranks).encode_pieces(pa.array(pieces, pa.binary()))
    assert encoded.to_pylist() == [
        make_tiktoken_encoding(ranks, ".+").encode_ordinary(piece) for piece in pieces
    ]


def test_token_digests_on_edge_case_texts(spark, odd_docs, as_folder):
    rows = collect_sorted_by_id(
        token_digests(
            spark,
            as_folder(
                documents=with_conflicting_columns(
                    odd_docs.union(odd_docs), "token_ids"
                )
            ),
        )
    )
    _, reference = load_rank_file(RANK_FILE)
    assert rows[::2] == rows[1::2]
    for row, text in zip(rows[::2], EDGE_CASE_TEXTS, strict=True):
        ids = np.array(reference.encode_ordinary(text or ""), "<u4")
        assert row[1:] == (len(ids), sha256(ids.tobytes()), sha256(text or ""))


def test_decode_handles_nulls_and_unknown_ids(spark, no_docs):
    tokenizer = load_tokenizer(spark)
    ids_df = spark.createDataFrame(
        [(None,), ([],), ([64, None],), ([-1],), ([10**6],), ([64, 65],)],
        "ids array<int>",
    )
    assert [row[0] for row in ids_df.select(tokenizer.decode("ids")).collect()] == [
        b"",
        b"",
        None,
        None,
        None,
        b"ab",
    ]
    assert no_docs.select(tokenizer.decode(tokenizer.encode("text"))).collect() == []


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="every byte"):
        Vocabulary.of({b"a": 0})

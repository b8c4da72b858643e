"""Split texts into passages and extract word shape and repetition features for each passage."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from foldwise.llm.batches import ranges
from foldwise.llm.quality import STOP_WORDS
from foldwise.llm.words import GOLDEN_GAMMA, Tokens, mix64, split_words

PASSAGE_WORDS = 64
PHRASE_WORDS = 3
PUNCTUATION = """.,;:!?"'()¿¡«»„“”…。、"""
N_FEATURES = 17


class PassageBags(NamedTuple):
    """Passage ``features`` for a batch of texts, ordered by text, with the passage count of each text in ``sizes``."""

    features: np.ndarray
    sizes: np.ndarray

    def per_text(self, values: np.ndarray, reducer: np.ufunc = np.add) -> np.ndarray:
        """Aggregate passage-level values by text."""
        return reducer.reduceat(values, np.cumsum(self.sizes) - self.sizes)

    def per_passage(self, values: np.ndarray) -> np.ndarray:
        """Repeat each text-level value for every passage in that text."""
        return values.repeat(self.sizes, axis=0)


def _word_shape_features(words: pa.Array) -> list[np.ndarray]:
    """Return shape features for each word, scaled to roughly [0, 1]."""
    stripped = pc.utf8_trim(words, PUNCTUATION)
    length = pc.utf8_length(words)
    n_punctuation = pc.subtract(pc.utf8_length(words), pc.utf8_length(stripped))
    flags = [
        pc.utf8_is_alpha(stripped),
        pc.utf8_is_numeric(stripped),
        pc.invert(pc.utf8_is_alnum(stripped)),
        pc.utf8_is_lower(stripped),
        pc.utf8_is_title(stripped),
        pc.utf8_is_upper(stripped),
        pc.is_in(pc.utf8_lower(stripped), pa.array(STOP_WORDS)),
        pc.ends_with(words, "."),
        pc.equal(n_punctuation, 1),
        pc.greater(n_punctuation, 1),
        pc.greater(length, 20),
    ]
    return [
        np.log1p(length.to_numpy()) / 3,
        *(flag.to_numpy(zero_copy_only=False) for flag in flags),
    ]


def _is_duplicate(keys: np.ndarray) -> np.ndarray:
    codes = pc.dictionary_encode(pa.array(keys)).indices.to_numpy()
    return np.diff(np.maximum.accumulate(codes), prepend=-1) == 0


def _repetition_features(words: Tokens, passage_ids: np.ndarray) -> list[np.ndarray]:
    """Flag words that repeat the previous word, recur in their passage, or end an n-gram already seen in their text."""
    word_hashes = mix64(words.text_no << 32 | words.kind)
    ngram_hashes = word_hashes.copy()
    for lag in range(1, PHRASE_WORDS):
        same_text = words.text_no[lag:] == words.text_no[:-lag]
        ngram_hashes *= GOLDEN_GAMMA
        ngram_hashes[lag:] += word_hashes[:-lag] * same_text
    repeats_previous = np.concatenate([[False], word_hashes[1:] == word_hashes[:-1]])[
        : len(word_hashes)
    ]
    return [
        repeats_previous,
        _is_duplicate(passage_ids << 32 | words.kind),
        _is_duplicate(ngram_hashes),
    ]


def extract_passage_features(texts: pa.Array) -> PassageBags:
    """Featurise each text as evenly sized passages of up to ``PASSAGE_WORDS`` words, or one empty passage if blank."""
    words = split_words(texts)
    n_words = words.counts()
    sizes = np.maximum(-(-n_words // PASSAGE_WORDS), 1)
    positions = ranges(np.zeros_like(n_words), n_words)
    passage_ids = (np.cumsum(sizes) - sizes)[words.text_no] + positions * sizes[
        words.text_no
    ] // n_words[words.text_no]
    lengths = np.bincount(passage_ids, minlength=sizes.sum())

    word_features = [
        *(feature[words.kind] for feature in _word_shape_features(words.distinct)),
        *_repetition_features(words, passage_ids),
    ]
    means = [
        np.bincount(passage_ids, values, len(lengths)) / np.maximum(lengths, 1)
        for values in word_features
    ]
    return PassageBags(
        np.column_stack(
            [*means, lengths / PASSAGE_WORDS, np.log1p(n_words).repeat(sizes) / 10]
        ),
        sizes,
    )

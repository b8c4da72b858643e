"""Format-preserving pseudonymisation of PII using only built-in Spark functions.

A value that passes its format's validation is encoded as a list of symbols, each with its own radix. A keyed
Feistel network permutes that list, and the result is formatted with the original punctuation and, where needed,
recomputed check digits. A pseudonym is therefore a valid value of the same length, equal values get equal
pseudonyms in every document, and distinct values never collide. No stored state or shuffle is required.

Candidates may overlap: every possible start and end position of a format is tried. Non-overlapping matches are
selected from left to right only after validation, so an adjacent number cannot cause a value to be missed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.llm.expressions import (
    select_disjoint_spans,
    let,
    find_overlapping_matches,
    replace_spans,
    with_excerpts,
)
from foldwise.llm.feistel import FeistelCipher
from foldwise.llm.personal_formats import PII_FORMATS, PiiFormat

PII_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"
_REPLACEMENT_SCHEMA = (
    "struct<kind: string, start: int, end: int, old: string, new: string>"
)


@dataclass(frozen=True)
class _Replacer:
    key: str
    formats: Sequence[PiiFormat]
    inverse: bool

    def _replacement(self, value: Column, start: Column) -> Column:
        """Return the replacement for a value using the first format in which it is valid, or null if there is none."""
        digest = hashlib.sha256(self.key.encode()).hexdigest()

        def build_replacement(fmt: PiiFormat) -> Column:
            pseudonym = fmt.pseudonym(
                value, FeistelCipher(digest, F.lit(fmt.kind), self.inverse)
            )
            fields = F.lit(fmt.kind), start, start + F.length(value), value
            return let(
                pseudonym,
                lambda new_value: F.when(
                    new_value.isNotNull(),
                    F.struct(*fields, new_value).cast(_REPLACEMENT_SCHEMA),
                ),
            )

        return F.coalesce(
            *(
                F.when(value.rlike(f"^(?:{fmt.pattern})$"), build_replacement(fmt))
                for fmt in self.formats
            )
        )

    def _longest_valid(self, match: Column) -> Column:
        """Return the replacement for a match, falling back to its longest valid prefix of whole words."""

        def try_prefix(acc: Column, n_words: Column) -> Column:
            prefix = F.array_join(F.slice(F.split(match.value, " "), 1, n_words), " ")
            return F.coalesce(
                acc, let(prefix, lambda value: self._replacement(value, match.start))
            )

        prefix_lengths = F.sequence(F.size(F.split(match.value, " ")), F.lit(1))
        return F.aggregate(
            prefix_lengths, F.lit(None).cast(_REPLACEMENT_SCHEMA), try_prefix
        )

    def found_in(self, row: Column) -> Column:
        """Scan the row's text and return replacements for all detected PII values."""
        matches = find_overlapping_matches(
            row.text, "|".join(fmt.pattern for fmt in self.formats)
        )
        replacements = F.filter(
            F.transform(matches, self._longest_valid),
            lambda replacement: replacement.isNotNull(),
        )
        return F.when(row.text.rlike("[0-9@]"), select_disjoint_spans(replacements))

    def at_spans(self, row: Column) -> Column:
        """Return replacements for the values at the row's ``pii_spans``."""

        def build_replacements(
            get_excerpt: Callable[[Column, Column], Column],
        ) -> Column:
            values = F.transform(
                row.pii_spans, lambda span: get_excerpt(span.start, span.end)
            )
            return F.zip_with(
                values,
                row.pii_spans,
                lambda value, span: self._replacement(value, span.start),
            )

        return with_excerpts(row.text, build_replacements)


def _apply_replacements(
    docs: DataFrame, get_replacements: Callable[[Column], Column]
) -> DataFrame:
    row, changes = F.col("row"), F.col("changes")
    changes_expr = F.coalesce(
        F.filter(get_replacements(row), lambda change: change.new != change.old),
        F.array(),
    )
    scanned = docs.select(F.struct("*").alias("row")).withColumn(
        "changes", changes_expr
    )
    text = F.when(F.size(changes) > 0, replace_spans(row.text, changes)).otherwise(
        row.text
    )
    spans = F.transform(
        changes, lambda change: F.struct(change.kind, change.start, change.end)
    ).cast(PII_SPANS_SCHEMA)
    return scanned.select(
        row.withField("text", text).withField("pii_spans", spans).alias("row")
    ).select("row.*")


def pseudonymise(
    docs: DataFrame, key: str, formats: Sequence[PiiFormat] = PII_FORMATS
) -> DataFrame:
    """Replace PII in ``text`` with pseudonyms and add a ``pii_spans`` column of ``kind, start, end`` structs.

    Offsets are zero-based code point positions, end exclusive, and apply to both the original and the new text.
    Candidates that fail validation, such as a card number with a wrong check digit, are left unchanged. Overlapping
    valid matches are resolved by earliest start, then longest match. The rare value that maps to itself has no span.
    Null text stays null and has no spans, all rows (including duplicates) and other columns are preserved, and
    runtime is linear in text length.

    Anyone with ``key`` can ``restore`` the originals. Spark query plans and event logs expose a digest of the key
    that grants the same access, so protect them like the key itself.
    """
    return _apply_replacements(docs, _Replacer(key, formats, inverse=False).found_in)


def restore(
    docs: DataFrame, key: str, formats: Sequence[PiiFormat] = PII_FORMATS
) -> DataFrame:
    """Reverse ``pseudonymise``, with the same edge case handling. A wrong key yields other valid values, not an error.

    The result is exact if the ``pii_spans`` column is present. Otherwise the texts are rescanned, which gives
    incorrect results where a pseudonym combined with adjacent digits happens to pass validation.
    """
    replacer = _Replacer(key, formats, inverse=True)
    return _apply_replacements(
        docs, replacer.at_spans if "pii_spans" in docs.columns else replacer.found_in
    )

"""Strict parsing of text that may be empty or truncated."""

from __future__ import annotations

from foldwise.functions.sql import text

# A decimal with optional sign and exponent. Possessive quantifiers never backtrack, so bad input fails in linear time.
DECIMAL_PATTERN = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+"

_STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'malformed')"


def lines(content: str) -> str:
    """Split text on LF or CRLF line endings."""
    return rf"split({content}, '\r?\n')"


def csv_records(content: str, schema: str) -> str:
    """Parse CSV text into an array of structs, skipping the header and empty lines."""
    non_empty_lines = f"filter({lines(content)}, line -> line != '')"
    return f"transform(filter({non_empty_lines}, (line, index) -> index > 0), line -> from_csv(line, {text(schema)}))"


def whole_json(content: str, schema: str) -> str:
    """Parse text as exactly one JSON document matching ``schema``, returning null for anything else.

    By itself, ``from_json`` returns partial results for truncated documents, ignores trailing text and
    accepts an object as a single-element array. Wrapping the text in a JSON envelope detects all three cases.
    """
    envelope = f"""concat('{{"documents":[', {content}, '],"closed":true}}')"""
    envelope_schema = text(
        f"documents ARRAY<{schema}>, closed BOOLEAN, malformed STRING"
    )
    parsed = f"from_json({envelope}, {envelope_schema}, {_STRICT_JSON_OPTIONS})"
    unwrap_expr = "IF(box.closed AND box.malformed IS NULL AND size(box.documents) = 1, get(box.documents, 0), NULL)"
    return f"get(transform(array({parsed}), box -> {unwrap_expr}), 0)"

"""Helpers for writing projections and aggregations as SQL text.

Jobs repeat an expression for dozens of features. As text each one costs a single call into the JVM,
where a tree of ``Column`` objects costs several calls per node.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """A column name as an identifier."""
    return "`" + name.replace("`", "``") + "`"


def format_column_list(names: Iterable[str]) -> str:
    """Column names as a comma-separated list of identifiers."""
    return ", ".join(map(quoted, names))


def text(value: str) -> str:
    """A string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def number(value: float | None) -> str:
    """A double literal that keeps every digit; an unmarked literal would be a decimal."""
    return "CAST(NULL AS DOUBLE)" if value is None else f"({float(value)!r}D)"


def double_array_literal(values: Iterable[float]) -> str:
    """A constant array of doubles, kept as one token so that thousands of values plan quickly."""
    return f"CAST(split('{','.join(repr(float(value)) for value in values)}', ',') AS ARRAY<DOUBLE>)"


def case_when(subject: str, results: Mapping[str, str]) -> str:
    """The expression that ``results`` holds for the string ``subject``, else null."""
    return f"CASE {subject} {' '.join(f'WHEN {text(key)} THEN {result}' for key, result in results.items())} END"


def over(keys: Iterable[str], order: str = "", frame: str = "") -> str:
    """A window clause."""
    partition = format_column_list(keys)
    clauses = [
        partition and f"PARTITION BY {partition}",
        order and f"ORDER BY {order}",
        frame,
    ]
    return f"OVER ({' '.join(filter(None, clauses))})"


def to_aliased_columns(**expressions: str) -> list[Column]:
    """Aliased columns for ``select`` and ``agg``."""
    return [
        F.expr(f"{expression} AS {quoted(name)}")
        for name, expression in expressions.items()
    ]


def with_derived_columns(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns. An expression may use a new column that is listed before it."""
    return rows.withColumns(
        {name: F.expr(expression) for name, expression in expressions.items()}
    )

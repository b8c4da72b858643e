"""Column expressions for regex matches and their offsets, using only built-in Spark functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

EXCERPT_BLOCK = 1024


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark otherwise re-evaluates it at each use in a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def array_sum(numbers: Column) -> Column:
    """Return the sum of an array of integers."""
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda acc, x: acc + x)


def array_prefix_sums(numbers: Column) -> Column:
    """Compute the inclusive prefix sums of an array in O(n log n), doubling the stride on each pass."""

    def scan_step(sums: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return F.transform(
            sums, lambda total, i: total + F.coalesce(F.get(sums, i - stride), F.lit(0))
        )

    def scan(values: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.floor(F.log2(F.size(values) + 1))), values, scan_step
        )

    return let(numbers, scan)


def find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches of ``pattern`` as ``value, start, end`` structs.

    The pattern must never produce an empty match. Offsets are 0-based in code points, and ``end`` is exclusive.
    """

    def add_offsets(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(values))
        ends = array_prefix_sums(
            F.zip_with(gaps, values, lambda gap, value: F.length(gap) + F.length(value))
        )
        return F.zip_with(
            values,
            ends,
            lambda value, end: F.struct(
                value.alias("value"),
                (end - F.length(value)).alias("start"),
                end.alias("end"),
            ),
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), add_offsets)


def find_overlapping_matches(text: Column, pattern: str) -> Column:
    """Like ``find_matches``, but include overlapping matches and return ``value, start`` structs."""

    def add_offsets(values: Column) -> Column:
        segments = F.slice(
            F.split(F.concat(F.lit(" "), text), f"(?={pattern})"), 1, F.size(values)
        )
        ends = array_prefix_sums(
            F.transform(segments, lambda segment: F.length(segment))
        )
        matches = F.zip_with(
            values,
            ends,
            lambda value, end: F.struct(value.alias("value"), (end - 1).alias("start")),
        )
        return F.when(F.size(values) > 0, matches).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(f"(?=({pattern}))"), 1), add_offsets)


def select_disjoint_spans(spans: Column) -> Column:
    """Greedily select non-overlapping spans from left to right. Expects short spans sorted by ``start``.

    Uses pointer doubling, which takes O(n log n) steps regardless of how many consecutive spans overlap.
    """

    def select_spans(spans: Column) -> Column:
        def find_successor(span: Column, i: Column) -> Column:
            candidates = F.sequence(i, i + span.end - span.start)
            return i + F.size(
                F.filter(candidates, lambda j: F.get(spans, j).start < span.end)
            )

        def double_pointers(state: Column, _: Column) -> Column:
            extension, jumps = (
                F.transform(state[name], lambda i: F.get(state.jumps, i))
                for name in ("path", "jumps")
            )
            path = F.concat(
                state.path, F.filter(extension, lambda i: i < F.size(spans))
            )
            return F.struct(path.alias("path"), jumps.alias("jumps"))

        initial = F.struct(
            F.array(F.lit(0)).alias("path"),
            F.transform(spans, find_successor).alias("jumps"),
        )
        path = F.aggregate(
            F.sequence(F.lit(0), F.floor(F.log2(F.size(spans)))),
            initial,
            double_pointers,
        ).path
        return F.when(
            F.size(spans) > 1, F.transform(path, lambda i: spans[i])
        ).otherwise(spans)

    return let(spans, select_spans)


def with_excerpts(
    text: Column, body: Callable[[Callable[[Column, Column], Column]], Column]
) -> Column:
    """Return ``body(get_excerpt)``, where ``get_excerpt(start, end)`` extracts that range of ``text``.

    Spark's substring scans from the start of the text, whereas ``get_excerpt`` scans only the blocks in the range.
    """

    def get_excerpt(blocks: Column, start: Column, end: Column) -> Column:
        block_indices = F.sequence(
            *((position / EXCERPT_BLOCK).cast("int") for position in (start, end))
        )
        block_text = F.array_join(
            F.transform(block_indices, lambda i: F.get(blocks, i)), ""
        )
        return block_text.substr(start % EXCERPT_BLOCK + 1, end - start)

    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{EXCERPT_BLOCK}}}+"), 0)
    return let(
        blocks, lambda blocks: body(lambda start, end: get_excerpt(blocks, start, end))
    )


def replace_spans(text: Column, edits: Column) -> Column:
    """Replace each edit's ``start`` to ``end`` range with its ``new`` value. ``edits`` must be sorted and disjoint."""

    def build_edited_prefix(get_excerpt: Callable[[Column, Column], Column]) -> Column:
        def build_segment(edit: Column, i: Column) -> Column:
            return F.concat(
                get_excerpt(F.coalesce(F.get(edits, i - 1).end, F.lit(0)), edit.start),
                edit.new,
            )

        return F.array_join(F.transform(edits, build_segment), "")

    return F.concat(
        with_excerpts(text, build_edited_prefix),
        F.substr(text, F.element_at(edits, -1).end + 1),
    )

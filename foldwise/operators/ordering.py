"""Compute exact ranks, running counts and quantiles without sorting a whole group in one task.

A window partitioned by ``(dataset, feature)`` would put all of a dataset's values on one core. These operators
first range-partition each column using a quantile sketch, sort only within each range, and add the counts of the
preceding ranges as an offset. The sketch affects only the partitioning, never the result.

They are designed for a few large groups such as datasets, folds or models, and they check the size of the data they
broadcast. Results are in long format: ``feature`` names the input column and ``value`` holds its value.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from fractions import Fraction
from itertools import batched, chain

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from foldwise.functions.sql import (
    with_derived_columns,
    format_column_list,
    to_aliased_columns,
    double_array_literal,
    over,
    quoted,
    text,
)
from foldwise.operators import sketches
from foldwise.runtime import (
    reliable_checkpoint,
    collect_summary,
    create_literal_df,
    get_shuffle_partitions,
)

MAX_RANGES = 4096
MAX_EDGES = 2_500_000
MAX_CELLS_PER_WINDOW = 1_000_000
BRACKET_ACCURACY = 2_000

MEDIAN = {"median": Fraction(1, 2)}
QUARTILES = {"q1": Fraction(1, 4), "median": Fraction(1, 2), "q3": Fraction(3, 4)}
OUTER_QUARTILES = {"q1": Fraction(1, 4), "q3": Fraction(3, 4)}

_PEER_FRAME = "RANGE BETWEEN CURRENT ROW AND CURRENT ROW"


def unpivot_columns(
    rows: DataFrame, columns: Sequence[str], carry: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per input row and column, so a single aggregation covers any number of columns."""
    return rows.unpivot(list(carry), list(columns), "feature", "value")


def sketch(
    rows: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    accuracy: int,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Return ``n_present`` and the approximate quantiles at ``probabilities`` (``edges``) per group and column.

    The relative rank error is at most ``1 / accuracy``.
    """
    exact_min_max_lambda = "(edge, share) -> CASE share WHEN 0 THEN lowest WHEN 1 THEN highest ELSE edge END"
    edges_expr = f"zip_with({sketches.quantiles('sketch', probabilities)}, {double_array_literal(probabilities)}, {exact_min_max_lambda})"
    sketch_df = sketches.column_sketches(rows, columns, accuracy, keys)
    return sketch_df.select(
        *keys,
        "feature",
        *to_aliased_columns(n_present=sketches.n_values("sketch"), edges=edges_expr),
    )


def _collect_sketch(
    rows: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    accuracy: int,
    keys: Sequence[str],
) -> pa.Table:
    """Collect the sketch once so all later tasks and retries see the same edges, as sketches depend on merge order."""
    return collect_summary(
        sketch(rows, columns, probabilities, accuracy, keys),
        MAX_EDGES // len(probabilities),
    )


def _binary_search_edges(
    values: DataFrame, name: str, comparison: str, n_edges: int
) -> DataFrame:
    """Add the number of sorted ``edges`` that satisfy ``edge <comparison> value``, using an unrolled binary search."""
    search_exprs, count_expr = {}, "0"
    for power in reversed(range(n_edges.bit_length())):
        step = 1 << power
        probe_expr = f"IF(get(edges, {count_expr} + {step - 1}) {comparison} value, {count_expr} + {step}, {count_expr})"
        count_expr = f"{name}_{power}" if power else name
        search_exprs[count_expr] = probe_expr
    return with_derived_columns(values, **search_exprs).drop(
        *(column for column in search_exprs if column != name)
    )


def _join_edges(
    rows: DataFrame,
    columns: Sequence[str],
    edges: pa.Table,
    keys: Sequence[str],
    carry: Sequence[str],
) -> DataFrame:
    """Broadcast join ``edges`` to the unpivoted non-null values.

    Edges are cast to the values' type, because distinct longs can compare equal to the same double.
    """
    values = unpivot_columns(rows, columns, [*keys, *carry]).where("value IS NOT NULL")
    edges_df = rows.sparkSession.createDataFrame(edges.drop_columns("n_present"))
    edges_df = with_derived_columns(
        edges_df, edges=f"try_cast(edges AS ARRAY<{dict(values.dtypes)['value']}>)"
    )
    return values.join(F.broadcast(edges_df), [*keys, "feature"])


def _with_range_no(values: DataFrame, n_edges: int) -> DataFrame:
    """Add ``range_no``, which increases with the value: odd if the value equals an edge, even otherwise."""
    with_edge_no = _binary_search_edges(values, "edge_no", "<", n_edges)
    return with_derived_columns(
        with_edge_no, range_no="2 * edge_no + int(get(edges, edge_no) <=> value)"
    ).drop("edges", "edge_no")


def assign_value_ranges(
    rows: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str] = (),
    carry: Sequence[str] = (),
) -> DataFrame:
    """Assign each non-null value a ``range_no``, splitting each group into more ranges than shuffle partitions."""
    n_ranges = min(max(4 * get_shuffle_partitions(rows.sparkSession), 32), MAX_RANGES)
    probabilities = [index / n_ranges for index in range(1, n_ranges)]
    edges = _collect_sketch(rows, columns, probabilities, 2 * n_ranges, keys)
    return _with_range_no(
        _join_edges(rows, columns, edges, keys, carry), len(probabilities)
    )


def running_counts(
    rows: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str] = (),
    carry: Sequence[str] = (),
    **weights: str,
) -> DataFrame:
    """Return each non-null value with ``<name>_below``, ``<name>_through`` and ``<name>_total`` per named weight.

    These sum the weight over the group's strictly smaller values, smaller or equal values, and all values.
    A value frequent enough to cause skew is always an edge of the sketch, so it gets its own range. The range
    totals alone determine the result for those rows, so they are salted to spread them across tasks.
    """
    group_keys = [*keys, "feature"]
    values = assign_value_ranges(rows, columns, keys, carry)
    partition_keys = ["range_no", *group_keys, "salt"]
    offset_exprs = {}
    within_range_exprs = {}
    output_exprs = {}
    for name, weight in weights.items():
        offset_exprs[f"{name}_end"] = (
            f"sum(sum({weight})) {over(group_keys, 'range_no')}"
        )
        offset_exprs[f"{name}_start"] = f"{offset_exprs[f'{name}_end']} - sum({weight})"
        offset_exprs[f"{name}_total"] = f"sum(sum({weight})) {over(group_keys)}"
        within_range_exprs[f"{name}_reached"] = (
            f"sum({weight}) {over(partition_keys, 'value')}"
        )
        within_range_exprs[f"{name}_equal"] = (
            f"sum({weight}) {over(partition_keys, 'value', _PEER_FRAME)}"
        )
        output_exprs[f"{name}_below"] = (
            f"{name}_start + IF(range_no % 2 = 1, 0, {name}_reached - {name}_equal)"
        )
        output_exprs[f"{name}_through"] = (
            f"IF(range_no % 2 = 1, {name}_end, {name}_start + {name}_reached)"
        )
        output_exprs[f"{name}_total"] = f"{name}_total"
    offsets = values.groupBy(*group_keys, "range_no").agg(
        *to_aliased_columns(**offset_exprs)
    )
    salted = with_derived_columns(
        values, salt="IF(range_no % 2 = 1, spark_partition_id(), 0)"
    )
    with_offsets = with_derived_columns(salted, **within_range_exprs).join(
        F.broadcast(offsets), [*group_keys, "range_no"]
    )
    return with_offsets.select(
        *group_keys, *carry, "value", *to_aliased_columns(**output_exprs)
    )


def average_ranks(
    rows: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str] = (),
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return each non-null value with its 1-based ``rank`` (averaged over ties) and percentile ``rank_share``."""
    cumulative_counts = running_counts(rows, columns, keys, carry, n="1")
    ranked = with_derived_columns(
        cumulative_counts,
        rank="(n_below + n_through + 1) / 2",
        rank_share="rank / n_total",
    )
    return ranked.drop("n_below", "n_through", "n_total")


def approximate_rank_shares(
    rows: DataFrame,
    columns: Sequence[str],
    carry: Sequence[str] = (),
    n_edges: int = 1023,
) -> DataFrame:
    """Estimate each non-null value's ``rank_share`` to within ``1 / n_edges``, without shuffling the input rows."""
    probabilities = [(index + 0.5) / n_edges for index in range(n_edges)]
    edges = rows.sparkSession.createDataFrame(
        _collect_sketch(rows, columns, probabilities, 4 * n_edges, ())
    )
    values = (
        unpivot_columns(rows, columns, carry)
        .where("value IS NOT NULL")
        .join(F.broadcast(edges), "feature")
    )
    with_edge_counts = _binary_search_edges(
        _binary_search_edges(values, "n_below", "<", n_edges),
        "n_through",
        "<=",
        n_edges,
    )
    rank_share_expr = (
        f"least((n_below + n_through) / {2 * n_edges} + 1 / (2 * n_present), 1D)"
    )
    return with_edge_counts.select(
        *carry, "feature", "value", *to_aliased_columns(rank_share=rank_share_expr)
    )


def _merge_intervals(intervals: Iterable[tuple[float, float]]) -> list[float]:
    """Merge overlapping ``intervals`` and return a flat list of alternating starts and ends."""
    bounds = []
    for start, end in sorted(intervals):
        if bounds and start <= bounds[-1]:
            bounds[-1] = max(bounds[-1], end)
        else:
            bounds += [start, end]
    return bounds


def _quantile_brackets(probabilities: Iterable[Fraction]) -> list[float]:
    """Return the bounds of disjoint intervals around ``probabilities``, with a margin of twice the sketch's error."""
    margin = 2 / BRACKET_ACCURACY
    return _merge_intervals(
        (max(p - margin, 0.0), min(p + margin, 1.0)) for p in probabilities
    )


def _group_by_cell(
    values: DataFrame, group: Sequence[str], n_edges: int
) -> GroupedData:
    """Group values into cells: one per distinct value inside a bracket, and one for all values between two brackets."""
    bracketed = F.expr("IF(range_no % 4 = 0, NULL, value) AS bracketed")
    return _with_range_no(values, n_edges).groupBy(*group, "range_no", bracketed)


def _with_running_counts(
    cells: DataFrame,
    keys: Sequence[str],
    agg_columns: Sequence[str],
    n_bracketed: float,
) -> DataFrame:
    """Add running counts to the cells, using one window per group unless ``n_bracketed`` exceeds the window limit."""
    group_keys = [*keys, "feature"]
    if n_bracketed <= MAX_CELLS_PER_WINDOW:
        running_sum_expr = f"sum(n_values) {over(group_keys, 'lowest')}"
        return with_derived_columns(
            cells,
            n_through=running_sum_expr,
            n_below=f"{running_sum_expr} - n_values",
            n_total=f"sum(n_values) {over(group_keys)}",
        )
    checkpointed = reliable_checkpoint(cells.withColumnRenamed("feature", "source"))
    cumulative_counts = running_counts(
        checkpointed,
        ["lowest"],
        [*keys, "source"],
        ["n_values", "highest", *agg_columns],
        n="n_values",
    )
    return cumulative_counts.drop("feature").withColumnsRenamed(
        {"source": "feature", "value": "lowest"}
    )


def _estimate_bracketed_count(edges: pa.Table, bounds: Sequence[float]) -> float:
    return max(edges["n_present"].to_pylist(), default=0) * (
        sum(bounds[1::2]) - sum(bounds[::2])
    )


def rank_cells(
    rows: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[Fraction],
    keys: Sequence[str] = (),
    carry: Sequence[str] = (),
    **agg_exprs: str,
) -> DataFrame:
    """Aggregate each group's values into cells, so that no cell of several distinct values spans a requested quantile.

    Each cell has ``lowest``, ``highest``, ``n_values``, running counts, and the aggregates in ``agg_exprs``.
    The first scan brackets each of ``probabilities`` with a sketch. The second keeps the distinct values inside
    the brackets and only counts the rest, so about 0.2% of the values are shuffled per quantile.
    """
    bounds = _quantile_brackets(probabilities)
    edges = _collect_sketch(rows, columns, bounds, BRACKET_ACCURACY, keys)
    cells = _group_by_cell(
        _join_edges(rows, columns, edges, keys, carry), [*keys, "feature"], len(bounds)
    ).agg(
        *to_aliased_columns(
            n_values="count(*)", lowest="min(value)", highest="max(value)", **agg_exprs
        )
    )
    return _with_running_counts(
        cells, keys, list(agg_exprs), _estimate_bracketed_count(edges, bounds)
    )


def equal_frequency_bins(
    rows: DataFrame, columns: Sequence[str], n_bins: int, keys: Sequence[str] = ()
) -> DataFrame:
    """Return the row count, positive count, min, max and mean of each non-empty equal-frequency bin.

    A value's ``bin_no`` is ``n_bins`` times the fraction of strictly smaller values, rounded down, so ties share a bin.
    """
    probabilities = [Fraction(index, n_bins) for index in range(1, n_bins)]
    cells = rank_cells(
        rows,
        columns,
        probabilities,
        keys,
        ["label"],
        positives="sum(label)",
        total="sum(value)",
    )
    return cells.groupBy(
        *keys,
        "feature",
        *to_aliased_columns(bin_no=f"int({n_bins} * n_below DIV n_total)"),
    ).agg(
        *to_aliased_columns(
            n_rows="sum(n_values)",
            n_positive="sum(positives)",
            min_value="min(lowest)",
            max_value="max(highest)",
            mean_value="sum(total) / sum(n_values)",
        )
    )


def _value_at(position: str) -> str:
    """Build an aggregate over cells for the value at a 0-based ``position``, which must be in or next to a bracket."""
    return f"""max(CASE WHEN {position} < n_below OR {position} >= n_through THEN NULL
                        WHEN {position} = n_below THEN lowest
                        WHEN {position} = n_through - 1 OR lowest = highest THEN highest
                        ELSE raise_error('The quantile sketch exceeded its error bound') END)"""


def _interpolate_quantiles(
    cells: DataFrame, probabilities: Mapping[str, Fraction], keys: Sequence[str]
) -> DataFrame:
    quantile_exprs = {}
    for name, probability in probabilities.items():
        scaled_position = f"((n_total - 1) * {probability.numerator})"
        denominator = probability.denominator
        lower = _value_at(f"({scaled_position} DIV {denominator})")
        upper = _value_at(
            f"(({scaled_position} + {denominator - 1}) DIV {denominator})"
        )
        quantile_exprs[name] = (
            f"{lower} + ({upper} - {lower}) * (max({scaled_position} % {denominator}) / {denominator})"
        )
    return cells.groupBy(*keys, "feature").agg(*to_aliased_columns(**quantile_exprs))


def exact_quantiles(
    rows: DataFrame,
    columns: Sequence[str],
    probabilities: Mapping[str, Fraction],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Compute exact, linearly interpolated quantiles.

    Returns one row per group and input column that has non-null values, with one output column per quantile.
    """
    return _interpolate_quantiles(
        rank_cells(rows, columns, list(probabilities.values()), keys),
        probabilities,
        keys,
    )


def _explode_input_versions(
    rows: DataFrame, inputs: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Explode each row into one row per input ``name`` and distinct non-null ``value`` across its per-fold versions.

    ``without_<fold>`` holds the value if it is in the training data when that fold is held out, and is null otherwise.
    """
    aliases = {
        version: f"version_{index}"
        for index, version in enumerate(dict.fromkeys(chain(*inputs.values())))
    }
    array_exprs = {
        name: f"array({', '.join(map(aliases.get, versions))})"
        for name, versions in inputs.items()
    }
    struct_exprs = (
        f"struct({text(name)} AS name, {array_expr} AS own)"
        for name, array_expr in array_exprs.items()
    )
    # Adding zero normalises -0.0 to 0.0. They compare equal but would otherwise count as distinct versions.
    projected = rows.selectExpr(
        "fold", *(f"({version}) + 0D AS {alias}" for version, alias in aliases.items())
    )
    values = projected.selectExpr("fold", f"inline(array({', '.join(struct_exprs)}))")
    values = values.selectExpr("*", "explode(array_distinct(own)) AS value").where(
        "value IS NOT NULL"
    )
    folds = range(max(map(len, inputs.values())))
    training_exprs = {
        f"without_{fold}": f"IF(fold != {fold} AND own[{fold}] = value, value, NULL)"
        for fold in folds
    }
    return values.select("name", "value", *to_aliased_columns(**training_exprs))


def training_fold_quantiles(
    rows: DataFrame,
    inputs: Mapping[str, Sequence[str]],
    probabilities: Mapping[str, Fraction],
) -> DataFrame:
    """Compute ``exact_quantiles`` per ``fold`` and input over all other folds, without replicating rows per fold.

    Each input is a list of expressions, one version per held-out fold. The versions mostly yield the same value,
    differing only where, for example, a null is imputed. All folds share one set of brackets, so each value maps to
    a single cell, which keeps a count for each fold that excludes that fold's rows.
    """
    values = _explode_input_versions(rows, inputs)
    bounds = _quantile_brackets(probabilities.values())
    training_columns = values.columns[2:]
    sketch_table = _collect_sketch(
        values, training_columns, bounds, BRACKET_ACCURACY, ["name"]
    )
    intervals = defaultdict(list)
    for name, edges in zip(
        sketch_table["name"].to_pylist(), sketch_table["edges"].to_pylist()
    ):
        intervals[name] += batched(edges or (), 2)
    records = [
        (name, _merge_intervals(input_intervals))
        for name, input_intervals in intervals.items()
    ]
    shared_edges = create_literal_df(
        rows.sparkSession, records, "name STRING, edges ARRAY<DOUBLE>"
    )
    with_edges = values.join(F.broadcast(shared_edges), "name")
    fold_stats_sql = ", ".join(
        f"struct({fold} AS fold, count({column}) AS n_values, min({column}) AS lowest, max({column}) AS highest)"
        for fold, column in enumerate(training_columns)
    )
    cells = _group_by_cell(
        with_edges, ["name"], len(training_columns) * len(bounds)
    ).agg(*to_aliased_columns(tallies=f"array({fold_stats_sql})"))
    cells = cells.selectExpr("name AS feature", "inline(tallies)").where("n_values > 0")
    return _interpolate_quantiles(
        _with_running_counts(
            cells, ["fold"], (), _estimate_bracketed_count(sketch_table, bounds)
        ),
        probabilities,
        ["fold"],
    )


def with_positions(
    rows: DataFrame,
    keys: Sequence[str],
    ranges: Sequence[str],
    order: Sequence[str],
    starts: DataFrame | None = None,
    derived: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add each row's ``position`` in its group, ordered by ``ranges`` and then ``order``.

    ``ranges`` are columns that split a group into partitions small enough to sort in one task. The partition
    offsets are joined on the window's partition keys, so the rows are shuffled only once. Positions start at 0, or
    at the group's ``first_position`` in ``starts``. Columns of ``order`` that are defined in ``derived`` are
    computed after the shuffle to reduce the shuffle size.
    """
    partition_keys = [*ranges, *keys]
    offset_expr = f"sum(`count`) {over(keys, format_column_list(ranges))} - `count`"
    offsets = (
        rows.groupBy(*partition_keys)
        .count()
        .select(*partition_keys, *to_aliased_columns(range_start=offset_expr))
    )
    if starts is not None:
        adjusted_offset = to_aliased_columns(
            range_start="range_start + coalesce(first_position, 0)"
        )
        offsets = offsets.join(starts, list(keys), "left").select(
            *partition_keys, *adjusted_offset
        )
    with_sort_keys = (
        with_derived_columns(rows.repartition(*partition_keys), **derived)
        if derived
        else rows
    )
    numbered = with_derived_columns(
        with_sort_keys,
        position=f"row_number() {over(partition_keys, format_column_list(order))}",
    )
    joined = numbered.join(offsets, partition_keys)
    return joined.selectExpr(
        *map(quoted, rows.columns), "range_start + position - 1 AS position"
    )

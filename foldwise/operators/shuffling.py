"""Randomly permute a column's values within each fold without moving the whole fold into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from foldwise.functions.sql import (
    with_derived_columns,
    format_column_list,
    to_aliased_columns,
    quoted,
    text,
)
from foldwise.operators.folds import RANGES_PER_REDUCER
from foldwise.operators.ordering import with_positions
from foldwise.runtime import get_shuffle_partitions


def permute_each_input(
    df: DataFrame, inputs: Sequence[str], n_repeats: int, seed: int
) -> DataFrame:
    """Return a copy of each row per ``draw_no`` and ``feature``, with only that input permuted within the fold.

    Two random orderings of the rows are joined on position, so each permutation uses every value exactly once.
    """
    repeated_df = df.selectExpr("*", f"explode(sequence(1, {n_repeats})) AS draw_no")
    n_buckets = RANGES_PER_REDUCER * get_shuffle_partitions(df.sparkSession)

    def assign_random_positions(salt: str) -> DataFrame:
        hash_expr = f"xxhash64({int(seed)}, {text(salt)}, draw_no, row_id)"
        hashed_df = with_derived_columns(
            repeated_df, ticket=hash_expr, ticket_range=f"pmod(ticket, {n_buckets})"
        )
        return with_positions(
            hashed_df, ["draw_no", "fold"], ["ticket_range"], ["ticket", "row_id"]
        )

    join_keys = ["draw_no", "fold", "position"]
    source_df = assign_random_positions("giver").selectExpr(
        *join_keys, f"struct({format_column_list(inputs)}) AS partner"
    )
    paired_df = assign_random_positions("taker").join(source_df, join_keys)
    exploded_df = paired_df.selectExpr(
        "*", f"explode(array({', '.join(map(text, inputs))})) AS feature"
    )
    permuted_exprs = {
        name: f"IF(feature = {text(name)}, partner.{quoted(name)}, {quoted(name)})"
        for name in inputs
    }
    return exploded_df.select(
        *df.drop(*inputs).columns,
        "draw_no",
        "feature",
        *to_aliased_columns(**permuted_exprs),
    )

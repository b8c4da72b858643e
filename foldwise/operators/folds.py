"""Deterministic, stratified cross-validation folds.

In each repeat, the rows of each label are sorted by the MD5 digest of ``<seed>:<repeat>:<id>`` and assigned to folds
round-robin. The result depends only on ids, labels and the seed, so separate jobs produce the same folds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from foldwise.functions.sql import with_derived_columns, to_aliased_columns, quoted
from foldwise.operators.ordering import with_positions
from foldwise.runtime import get_shuffle_partitions

N_FOLDS = 5
N_REPEATS = 10
SEED = 42
RANGES_PER_REDUCER = 4


def assign_folds(
    df: DataFrame,
    repeats: int = 1,
    seed: int = SEED,
    keys: Sequence[str] = (),
    row_id: str = "row_id",
) -> DataFrame:
    """Return each row once per ``repeat_no`` with its ``fold``. Fold sizes differ by at most one per group and label.

    Digests are uniformly distributed, so their prefixes split even the majority class into balanced ranges. Only the
    prefix is shuffled, because a full digest is incompressible and larger than a narrow row.
    """
    prefix_length = len(
        f"{RANGES_PER_REDUCER * get_shuffle_partitions(df.sparkSession):x}"
    )
    repeated = df.selectExpr("*", f"explode(sequence(0, {repeats - 1})) AS repeat_no")
    digest_expr = f"md5(concat('{int(seed)}:', repeat_no, ':', {quoted(row_id)}))"
    bucketed = with_derived_columns(
        repeated, digest_range=f"left({digest_expr}, {prefix_length})"
    )
    group_keys = [*keys, "repeat_no", "label"]
    ranked = with_positions(
        bucketed,
        group_keys,
        ["digest_range"],
        ["digest", row_id],
        derived={"digest": digest_expr},
    )
    return ranked.selectExpr(
        *map(quoted, df.columns), "repeat_no", f"int(position % {N_FOLDS}) AS fold"
    )


def fold_column(repeat_no: int) -> str:
    """Return the name of the fold column for a repeat."""
    return f"fold_{repeat_no}" if repeat_no else "fold"


def with_fold_columns(df: DataFrame, repeats: int = 1, seed: int = SEED) -> DataFrame:
    """Add one fold column per repeat. Only ids and labels are replicated to compute the repeats."""
    if repeats == 1:
        return assign_folds(df, seed=seed).drop("repeat_no")
    pivot_exprs = {
        fold_column(repeat): f"max(IF(repeat_no = {repeat}, fold, NULL))"
        for repeat in range(repeats)
    }
    folds = (
        assign_folds(df.select("row_id", "label"), repeats, seed)
        .groupBy("row_id")
        .agg(*to_aliased_columns(**pivot_exprs))
    )
    return df.join(folds, "row_id")


def expand_by_fold(df: DataFrame) -> DataFrame:
    """Replicate each row once per ``fold``, setting ``held_out`` to true for the row's assigned fold."""
    renamed = df.withColumnRenamed("fold", "own_fold")
    repeated = renamed.selectExpr("*", f"explode(sequence(0, {N_FOLDS - 1})) AS fold")
    return with_derived_columns(repeated, held_out="fold = own_fold").drop("own_fold")

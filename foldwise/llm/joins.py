"""A salted many-to-one join for skewed join keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.runtime import get_shuffle_partitions


def salted_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    spread_by: str,
    how: str = "left",
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which has one row per ``join_key``, spreading hot keys across tasks.

    Rows are salted by ``spread_by``, and each lookup row is replicated only to the salts that occur for its key:
    once for a rare key, once per partition for a hot key. ``df`` is read twice, so it should be materialised.
    """
    salted_df = df.withColumn(
        "salt",
        F.pmod(F.xxhash64(spread_by), F.lit(get_shuffle_partitions(df.sparkSession))),
    )
    replicated_df = (
        salted_df.select(join_key, "salt").distinct().join(lookup_df, join_key)
    )
    return salted_df.join(replicated_df, [join_key, "salt"], how).drop("salt")

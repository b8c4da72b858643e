"""Temperature sampling to mix sources at target weights.

A source's weight is its share of the tokens raised to an exponent: 1 keeps the natural distribution and 0 makes it
uniform. The exponent is found by bisection. Each source is then allocated a quota of the token budget, filled by
full epochs over its documents and one partial epoch. Documents are hashed into blocks, and each epoch reads the
blocks in a new random order, so no source is ever globally sorted or collected in one place.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from foldwise.llm.batches import apply_to_texts
from foldwise.llm.joins import salted_lookup
from foldwise.runtime import reliable_checkpoint, collect_summary

BISECTION_STEPS = 60
BUCKET_BITS = 12
MAX_BROADCAST_BYTES = 16 * 2**20
SOURCE_ROW_BYTES = 80

# Exceeding this many distinct source sizes would require over 500 trillion tokens.
MAX_DISTINCT_SIZES = 2**25

# The default target entropy is interpolated by this fraction from the natural distribution to the uniform one.
DEFAULT_FLATTENING = 0.75


def estimate_token_count(text: Column | str) -> Column:
    """Estimate the token count without a tokenizer: the number of words plus one end-of-text token."""

    def count_tokens(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                len(content.split()) + 1
                for content in np.asarray(texts.cast(pa.binary()))
            ],
            pa.int64(),
        )

    return apply_to_texts(count_tokens, text, "long")


def temperature_weights(
    tokens: np.ndarray, exponent: float, n_sources: np.ndarray | int = 1
) -> np.ndarray:
    """Return the normalised per-source weight for each size in ``tokens``, given ``n_sources`` of that size."""
    powers = tokens.astype(float) ** exponent
    return powers / (n_sources * powers).sum()


def entropy(weights: np.ndarray, n_sources: np.ndarray | int = 1) -> float:
    """Return the entropy in nats of positive ``weights``, each occurring ``n_sources`` times."""
    return float(-(n_sources * weights * np.log(weights)).sum())


def _bisect(
    predicate: Callable[[float], bool], feasible: float, target: float
) -> float:
    """Find the value closest to ``target`` that satisfies a monotonic ``predicate``, which holds at ``feasible``."""
    if predicate(target):
        return target
    for _ in range(BISECTION_STEPS):
        midpoint = (feasible + target) / 2
        feasible, target = (
            (midpoint, target) if predicate(midpoint) else (feasible, midpoint)
        )
    return feasible


@dataclass(frozen=True)
class MixtureConfig:
    """Targets and limits for temperature sampling.

    The exponent is the largest value up to 1 whose weights reach ``target_entropy`` nats. If a source would then be
    read more than ``max_epochs`` times, the smallest exponent that respects this limit is used instead.
    ``budget_tokens`` defaults to the size of the corpus.
    """

    target_entropy: float | None = None
    max_epochs: float = 4.0
    budget_tokens: int | None = None
    block_tokens: int = 2**18
    seed: int = 42

    def exponent(
        self, tokens: np.ndarray, budget: int, n_sources: np.ndarray | int = 1
    ) -> float:
        """Solve for the exponent, given ``n_sources`` of each size in ``tokens``.

        Raises ``ValueError`` if no mixture can fill the budget within ``max_epochs``.
        """
        if budget > self.max_epochs * (total := (n_sources * tokens).sum()):
            raise ValueError(
                f"{total} tokens cannot fill a budget of {budget} in {self.max_epochs} epochs"
            )

        def entropy_at(exponent: float) -> float:
            return entropy(temperature_weights(tokens, exponent, n_sources), n_sources)

        def within_epoch_limit(exponent: float) -> bool:
            return (
                budget * temperature_weights(tokens, exponent, n_sources)
                <= self.max_epochs * tokens
            ).all()

        natural, uniform = entropy_at(1), entropy_at(0)
        target = (
            natural + DEFAULT_FLATTENING * (uniform - natural)
            if self.target_entropy is None
            else self.target_entropy
        )
        return _bisect(
            within_epoch_limit,
            1.0,
            _bisect(lambda exponent: entropy_at(exponent) >= target, 0.0, 1.0),
        )

    def source_weights(self, doc_sizes: DataFrame) -> DataFrame:
        """Return each ``source`` with its size, ``exponent``, ``weight`` and ``quota`` (its share of the token budget).

        ``doc_sizes`` has ``source`` and ``n_tokens`` columns. Any number of sources is supported, e.g. one per host:
        only distinct source sizes are collected to the driver, and ``t`` tokens yield fewer than ``sqrt(2 * t)``.
        """
        totals = reliable_checkpoint(
            doc_sizes.groupBy("source").agg(F.sum("n_tokens").alias("source_tokens"))
        )
        histogram = collect_summary(
            totals.groupBy("source_tokens").count(), MAX_DISTINCT_SIZES
        ).sort_by("source_tokens")
        tokens, n_sources = (column.to_numpy() for column in histogram.columns)
        budget = (
            int(tokens @ n_sources)
            if self.budget_tokens is None
            else self.budget_tokens
        )
        exponent = self.exponent(tokens, budget, n_sources)
        weight = F.pow("source_tokens", exponent) / float(tokens**exponent @ n_sources)
        return totals.withColumns(
            {
                "exponent": F.lit(exponent),
                "weight": weight,
                "quota": F.rint(budget * weight).cast("long"),
                "n_blocks": F.ceil(F.col("source_tokens") / self.block_tokens),
            }
        )


def _exclusive_running_sum(column: str, window: WindowSpec) -> Column:
    return F.sum(column).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ) - F.col(column)


def _fits_broadcast(sources: DataFrame) -> bool:
    row_bytes = F.octet_length(F.col("source").cast("string")) + SOURCE_ROW_BYTES
    return (sources.select(F.sum(row_bytes)).first()[0] or 0) <= MAX_BROADCAST_BYTES


def _assign_blocks(df: DataFrame, sources: DataFrame, broadcast: bool) -> DataFrame:
    """Join each row to its source's statistics and assign it a ``block``."""
    joined = (
        df.join(F.broadcast(sources), "source")
        if broadcast
        else salted_lookup(df, sources, "source", "draw")
    )
    return joined.withColumn("block", F.pmod("draw", "n_blocks"))


def _build_epoch_schedule(doc_sizes: DataFrame, seed: int) -> DataFrame:
    """Return the blocks read in each ``epoch``, with ``block_start``, their cumulative token offset in the source.

    Blocks are permuted by sorting on their hashes and bucketed by hash prefix. Running totals are computed within
    each bucket and then across buckets, of which each source has a fixed number.
    """
    blocks = doc_sizes.groupBy("source", "source_tokens", "quota", "block").agg(
        F.sum("n_tokens").alias("size")
    )
    epoch_blocks = blocks.withColumn(
        "epoch",
        F.explode(F.expr("sequence(0, greatest(quota - 1, 0) DIV source_tokens)")),
    )
    epoch_blocks = epoch_blocks.withColumn(
        "turn", F.xxhash64(F.lit(seed), "source", "epoch", "block")
    )
    epoch_blocks = epoch_blocks.withColumn(
        "shelf", F.shiftright("turn", 64 - BUCKET_BITS)
    )

    epoch_keys = ["source", "epoch"]
    bucket_keys = ["source", "epoch", "shelf"]
    buckets = epoch_blocks.groupBy(bucket_keys).agg(F.sum("size").alias("size"))
    bucket_start = _exclusive_running_sum(
        "size", Window.partitionBy(epoch_keys).orderBy("shelf")
    )
    buckets = buckets.select(*bucket_keys, bucket_start.alias("base"))
    offset_in_bucket = _exclusive_running_sum(
        "size", Window.partitionBy(bucket_keys).orderBy("turn", "block")
    )
    start = F.col("epoch") * F.col("source_tokens") + F.col("base") + offset_in_bucket
    scheduled = (
        epoch_blocks.join(buckets, bucket_keys)
        .withColumn("block_start", start)
        .where("block_start < quota")
    )
    return scheduled.select("source", "block", "epoch", "block_start")


def mix_sources(
    docs: DataFrame,
    config: MixtureConfig = MixtureConfig(),
    n_tokens: Column | None = None,
) -> DataFrame:
    """Sample documents into a mixture, returning one row per document occurrence.

    Adds ``n_tokens``, ``epoch``, ``position``, ``weight`` and ``exponent`` to the input columns. Every source meets
    its quota to within half a document, and the sample counts of its documents differ by at most one.
    ``position`` runs from 0 to 1 through a source's quota; sorted by it, every contiguous range of the result has
    the target mixture. The result depends on the seed but not on how the input is partitioned.

    ``n_tokens`` is the token count per row and defaults to ``estimate_token_count``; nulls and values below 1 count
    as 1. A null ``source`` is treated as its own source, and duplicate rows as separate documents.
    """
    size = F.greatest(
        (estimate_token_count("text") if n_tokens is None else n_tokens).cast("long"),
        F.lit(1),
    )
    doc_hash = F.xxhash64(F.lit(config.seed), "doc_id", "text")
    # Wrap the source in a struct to make the join key null-safe.
    source_key = F.struct("source").alias("source")
    keyed_df = docs.select(
        source_key,
        size.alias("n_tokens"),
        doc_hash.alias("draw"),
        F.struct("*").alias("row"),
    )
    doc_sizes = reliable_checkpoint(keyed_df.drop("row"))
    sources = config.source_weights(doc_sizes)
    broadcast = _fits_broadcast(sources)

    offset_in_block = _exclusive_running_sum(
        "n_tokens", Window.partitionBy("source", "block").orderBy("draw", "n_tokens")
    )
    assigned_df = _assign_blocks(keyed_df, sources, broadcast).withColumn(
        "middle", offset_in_block + F.col("n_tokens") / 2
    )
    samples = assigned_df.join(
        _build_epoch_schedule(
            _assign_blocks(doc_sizes, sources, broadcast), config.seed
        ),
        ["source", "block"],
    )
    samples = samples.where("block_start + middle < quota").withColumn(
        "position", F.expr("(block_start + middle) / quota")
    )
    row = F.col("row")
    for name in ("n_tokens", "epoch", "position", "weight", "exponent"):
        row = row.withField(name, F.col(name))
    return samples.select(row.alias("row")).select("row.*")

"""Mixture weights reach the target entropy, and the sampled documents match those weights."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from foldwise.llm.jobs import temperature_mix
from foldwise.llm.mixing import MixtureConfig, entropy, mix_sources, temperature_weights
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    with_conflicting_columns,
    split_words,
)

TOKEN_COUNTS = np.array([90_000, 9_000, 900, 100])


@pytest.fixture(scope="module")
def uneven(spark):
    sources = ["web"] * 4000 + ["books"] * 600 + [None] * 150
    return documents(
        spark, ["word " * (i % 40) for i in range(len(sources))], sources=sources
    )


def test_bisection_reaches_target_entropy():
    exponent = MixtureConfig(target_entropy=1.0, max_epochs=1000).exponent(
        TOKEN_COUNTS, 100_000
    )
    assert entropy(temperature_weights(TOKEN_COUNTS, exponent)) == pytest.approx(1.0)
    assert MixtureConfig(target_entropy=0.1).exponent(TOKEN_COUNTS, 100_000) == 1
    assert (
        MixtureConfig(target_entropy=9, max_epochs=1000).exponent(TOKEN_COUNTS, 100_000)
        == 0
    )


def test_max_epochs_overrides_target_entropy():
    exponent = MixtureConfig(target_entropy=1.0, max_epochs=3).exponent(
        TOKEN_COUNTS, 100_000
    )
    assert (
        100_000 * temperature_weights(TOKEN_COUNTS, exponent) / TOKEN_COUNTS
    ).max() == pytest.approx(3)
    with pytest.raises(ValueError, match="cannot fill"):
        MixtureConfig(max_epochs=3).exponent(TOKEN_COUNTS, 300_001)


def test_grouping_sources_by_size_gives_same_exponent():
    n_sources = np.array([1, 3, 20, 500])
    config = MixtureConfig(max_epochs=1000)
    expected = config.exponent(TOKEN_COUNTS.repeat(n_sources), 100_000)
    assert 0 < expected < 1 and config.exponent(
        TOKEN_COUNTS, 100_000, n_sources
    ) == pytest.approx(expected)


def test_mix_is_unchanged_without_broadcast(uneven, monkeypatch):
    expected = set(mix_sources(uneven, MixtureConfig(block_tokens=500)).collect())
    monkeypatch.setattr("foldwise.llm.mixing.MAX_BROADCAST_BYTES", 0)
    assert (
        set(mix_sources(uneven, MixtureConfig(block_tokens=500)).collect()) == expected
    )


def test_handles_high_cardinality_sources_with_hot_key(spark):
    docs = spark.range(375_000).selectExpr(
        "id AS doc_id", "'' AS text", "string(IF(id % 3 = 0, 0, id)) AS source"
    )
    mixed = mix_sources(
        docs,
        MixtureConfig(target_entropy=99, budget_tokens=2 * 250_001),
        n_tokens=F.lit(1),
    )
    histogram = (
        mixed.groupBy("source")
        .agg(F.count("*").alias("n_uses"))
        .groupBy("n_uses")
        .count()
    )
    assert histogram.collect() == [(2, 250_001)]


def test_every_source_fills_its_quota_evenly(uneven):
    rows = (
        mix_sources(uneven, MixtureConfig(budget_tokens=80_000, block_tokens=500))
        .toPandas()
        .fillna({"source": ""})
    )
    doc_counts = {"web": 4000, "books": 600, "": 150}
    assert rows.groupby("source").weight.first().sum() == pytest.approx(1)
    for source, sample in rows.sort_values("position").groupby("source"):
        quota = 80_000 * sample.weight.iloc[0]
        repeats = sample.doc_id.value_counts()
        assert (
            abs(sample.n_tokens.sum() - quota) <= 21
            and not sample.duplicated(["doc_id", "epoch"]).any()
        )
        assert repeats.max() <= 4 and (
            repeats.max() == 1
            or len(repeats) == doc_counts[source]
            and repeats.min() >= repeats.max() - 1
        )
        np.testing.assert_allclose(
            sample.position,
            (sample.n_tokens.cumsum() - sample.n_tokens / 2) / quota,
            atol=1e-3,
        )
    first, second = (
        rows.query(f"source == '' and epoch == {i}").sort_values("position").doc_id
        for i in (0, 1)
    )
    assert list(first) != list(second) and set(first) == set(second)


def test_sampling_depends_on_seed_but_not_partitioning(uneven):
    def collect_sample(docs, seed: int) -> set:
        mixed = mix_sources(
            docs, MixtureConfig(block_tokens=500, seed=seed), n_tokens=F.col("n_chars")
        )
        return set(mixed.select("doc_id", "epoch", "position").collect())

    assert (
        collect_sample(uneven.repartition(7), 1)
        == collect_sample(uneven, 1)
        != collect_sample(uneven, 2)
    )


def test_single_source_preserves_edge_case_and_duplicate_rows(spark):
    docs = documents(
        spark, EDGE_CASE_TEXTS * 2, ids=[*range(len(EDGE_CASE_TEXTS) - 1), None] * 2
    )
    rows = collect_sorted_by_id(
        mix_sources(with_conflicting_columns(docs, "block", "quota", "epoch"))
    )
    assert [(row.text, row.n_tokens) for row in rows[::2]] == [
        (text, len(split_words(text)) + 1) for text in EDGE_CASE_TEXTS
    ]
    assert len(rows) == 2 * len(EDGE_CASE_TEXTS) and {
        (row.block, row.epoch, row.weight) for row in rows
    } == {("mine", 0, 1)}


def test_empty_input(spark, no_docs, as_folder):
    assert temperature_mix(spark, as_folder(documents=no_docs)).collect() == []


def test_sampling_matches_sequential_scan_of_shuffled_blocks_up_to_quota(uneven):
    sizes = uneven.groupBy("source").agg(F.sum(F.col("doc_id") % 40 + 1)).collect()
    mixed = mix_sources(uneven, MixtureConfig(block_tokens=500)).collect()
    expected = []
    raw_weights = {source: n_tokens ** mixed[0].exponent for source, n_tokens in sizes}
    for source, n_tokens in sizes:
        quota = round(
            sum(size for _, size in sizes)
            * raw_weights[source]
            / sum(raw_weights.values())
        )
        tokens_read = 0
        source_docs = uneven.where(F.col("source").eqNullSafe(source)).withColumn(
            "draw", F.expr("xxhash64(42, doc_id, text)")
        )
        source_docs = source_docs.withColumn("epoch", F.explode(F.lit([0, 1, 2, 3])))
        block_sort_key = f"xxhash64(42, struct(source), bigint(epoch), pmod(draw, {-(-n_tokens // 500)}))"
        for epoch, _, _, doc_id in sorted(
            source_docs.selectExpr("epoch", block_sort_key, "draw", "doc_id").collect()
        ):
            if tokens_read + (doc_id % 40 + 1) / 2 < quota:
                expected.append((doc_id, epoch))
            tokens_read += doc_id % 40 + 1
    assert sorted((row.doc_id, row.epoch) for row in mixed) == sorted(expected)

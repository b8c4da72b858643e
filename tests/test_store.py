"""Versioned tables tolerate failed writes and batch replays, and temporary data stays in the checkpoint directory."""

from functools import partial
from pathlib import Path
from unittest.mock import Mock

import pytest

from foldwise import runtime
from foldwise.sources import store
from foldwise.sources.store import JobOutput, VersionedTable


@pytest.fixture
def rows(spark):
    return lambda *records: runtime.create_literal_df(
        spark, records, "name STRING, amount INT"
    )


def read_sorted_rows(table: VersionedTable) -> list[tuple]:
    return sorted(
        map(tuple, VersionedTable(table.spark, table.folder).read().collect())
    )


def test_upsert_replaces_all_rows_with_matching_key(spark, rows, out):
    table = VersionedTable(spark, out, keys=["name"], partition_by=["name"])
    table.add(rows(("007", 1), ("007", 2), ("a/b=c", 3))).add(rows(("007", 4))).add(
        rows()
    )
    assert read_sorted_rows(table) == [("007", 4), ("a/b=c", 3)]


def test_tombstone_deletes_key_until_reinserted(spark, rows, tmp_path):
    table = VersionedTable(spark, f"{tmp_path}/odd [name]*", keys=["name"]).add(
        rows(("a", 1), ("b", 2), ("c", 3))
    )
    table.add(
        rows(("a", None), ("b", None)).selectExpr(
            "*", f"true AS {store.TOMBSTONE_COLUMN}"
        )
    ).add(rows(("b", 4)))
    assert read_sorted_rows(table) == [("b", 4), ("c", 3)]


def test_replace_supersedes_earlier_versions_without_modifying_them(spark, rows, out):
    table = VersionedTable(spark, out).add(rows(("a", 1))).add(rows(("a", 2)))
    snapshot_df = table.read()
    assert (
        read_sorted_rows(table.replace(rows(("b", 3)))) == [("b", 3)]
        and snapshot_df.count() == 2
    )


def test_failed_write_leaves_table_unchanged(spark, rows, out):
    table = VersionedTable(spark, out).replace(rows(("a", 1)))
    with pytest.raises(Exception, match="stopped"):
        table.replace(
            spark.range(8).selectExpr(
                "'b' AS name", "int(IF(id < 7, id, raise_error('stopped'))) AS amount"
            )
        )
    assert read_sorted_rows(table) == [("a", 1)]
    assert read_sorted_rows(table.add(rows(("c", 2)))) == [("a", 1), ("c", 2)]


def test_batch_replay_is_idempotent_across_compaction(spark, rows, out, monkeypatch):
    monkeypatch.setattr(store, "COMPACT_AFTER", 3)
    table = VersionedTable(spark, out)
    for batch_id in (0, 0, 1, 2, 2, 3):
        table.add(rows(("a", batch_id)), batch_id)
    assert (
        read_sorted_rows(table) == [("a", 0), ("a", 1), ("a", 2), ("a", 3)]
        and len(table.versions()) == 2
    )


def test_default_output_dirs_are_unique_and_under_checkpoint_dir(spark):
    first_dir, second_dir = (
        Path(JobOutput(spark, None, "job").folder) for _ in range(2)
    )
    assert first_dir != second_dir and first_dir.is_relative_to(
        runtime.get_checkpoint_dir(spark)
    )


def test_cluster_requires_explicit_checkpoint_dir():
    cluster_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_checkpoint_dir(cluster_spark)


def test_collect_summary_raises_when_max_rows_exceeded(spark):
    with pytest.raises(ValueError, match="at most 10"):
        runtime.collect_summary(spark.range(11), max_rows=10)


def test_table_is_recomputed_only_when_cache_key_changes(spark, out):
    table = VersionedTable(spark, out)
    counts = [
        table.keep_current(key, partial(spark.range, n)).read().count()
        for n, key in enumerate("aab", 1)
    ]
    assert counts == [1, 1, 3]

"""Read WARC archives in parallel splits, verifying every record boundary.

A task that starts mid-file cannot distinguish a record from a payload that looks like one, such as a nested
WARC archive. Tasks therefore only emit candidates: each offset at which a record parses, and the offset at which
the next record would start. The actual records are those reachable through this chain from the start of the file.
Pointer jumping finds them in O(log n) steps, locally within each split and with joins across splits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from foldwise.llm.warc_records import Archive, Storage
from foldwise.runtime import core_count, reliable_checkpoint

SPLIT_BYTES = 4 * 2**20
TASK_BYTES = 64 * 2**20
UNREADABLE = "unreadable"

CANDIDATES_SCHEMA = pa.schema(
    {"path": pa.string(), "start": pa.int64(), "end": pa.int64()}
    | dict.fromkeys(["offsets", "successors", "exits"], pa.list_(pa.int64()))
)
RECORDS_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)


def _trace_record_chains(
    offsets: np.ndarray, successors: np.ndarray, entry_offset: int = -1
) -> tuple[np.ndarray, np.ndarray]:
    """Return where each candidate's chain exits the split or breaks, and a mask of those reachable from ``entry_offset``."""
    jumps = np.where(
        np.isin(successors, offsets),
        np.searchsorted(offsets, successors),
        np.arange(len(offsets)),
    )
    is_reachable = offsets == entry_offset
    for _ in range(len(offsets).bit_length()):
        is_reachable[jumps[is_reachable]] = True
        jumps = jumps[jumps]
    return successors[jumps], is_reachable


def _find_candidates(
    storage: Storage, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for split in (row for batch in batches for row in batch.to_pylist()):
        with Archive(storage, split["path"]) as archive:
            magic_offsets = archive.magic_offsets(split["start"], split["end"])
            links = [
                (offset, record.end)
                for offset in magic_offsets
                if (record := archive.record_at(offset, with_block=False))
            ]
        offsets, successors = np.array(links, np.int64).reshape(-1, 2).T.copy()
        candidates = {
            "offsets": offsets,
            "successors": successors,
            "exits": _trace_record_chains(offsets, successors)[0],
        }
        yield pa.RecordBatch.from_pylist([split | candidates], CANDIDATES_SCHEMA)


def _find_split_entry_offsets(candidates_df: DataFrame, max_splits: int) -> DataFrame:
    """Return the offsets at which each file's record chain enters a split, as ``path`` and ``entry``."""
    edges_df = candidates_df.selectExpr(
        "path", "end", "inline(arrays_zip(offsets, exits)) AS (entry, target)"
    )
    edges_df = edges_df.where("target >= end").drop("end")
    reachable_df = candidates_df.where("start = 0").select(
        "path", F.col("start").alias("entry")
    )
    possible_entries_df = (
        edges_df.select("path", F.col("target").alias("entry"))
        .union(reachable_df)
        .distinct()
    )
    jumps_df = edges_df.join(possible_entries_df, ["path", "entry"], "semi")
    for _ in range((max_splits - 1).bit_length()):
        jumps_df = reliable_checkpoint(jumps_df)
        reachable_df = reliable_checkpoint(
            reachable_df.union(
                reachable_df.join(jumps_df, ["path", "entry"]).select("path", "target")
            )
        )
        next_jumps_df = jumps_df.toDF("path", "target", "further")
        jumps_df = jumps_df.join(next_jumps_df, ["path", "target"]).select(
            "path", "entry", F.col("further").alias("target")
        )
    return reachable_df


def _read_reachable_records(
    storage: Storage, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for split in (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    ):
        offsets, successors = (
            np.array(split[name], np.int64) for name in ("offsets", "successors")
        )
        exit_offsets, is_reachable = _trace_record_chains(
            offsets, successors, split["entry"]
        )
        rows = []
        with Archive(storage, split["path"]) as archive:
            for offset in offsets[is_reachable].tolist():
                record = archive.record_at(offset)
                rows.append(
                    (
                        split["path"],
                        offset,
                        record.fields.get("warc-type"),
                        record.fields,
                        record.payload,
                    )
                )
        if (
            chain_end := int(exit_offsets[is_reachable].max(initial=split["entry"]))
        ) < split["end"]:
            rows.append((split["path"], chain_end, UNREADABLE, None, None))
        yield pa.record_batch([list(column) for column in zip(*rows)], RECORDS_SCHEMA)


def read_warc(
    spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read WARC records into the columns ``path``, ``offset``, ``record_type``, ``fields`` and ``payload``.

    ``path`` is a file, directory or glob. Archives are uncompressed or contain one gzip member per record. ``fields``
    maps lowercase header names to values. A corrupt file yields one row of type ``unreadable`` where its record
    chain breaks; nothing after that offset can be verified. Empty files and directories yield no records.
    """
    files_df = (
        spark.read.format("binaryFile")
        .load(path)
        .select("path", "length")
        .where("length > 0")
    )
    max_file_bytes, total_bytes = (
        size or 1 for size in files_df.select(F.max("length"), F.sum("length")).first()
    )
    splits_df = files_df.withColumn(
        "start",
        F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes))),
    )
    splits_df = splits_df.select(
        "path", "start", F.least(F.col("start") + split_bytes, "length").alias("end")
    )
    splits_df = splits_df.repartition(max(core_count(spark), total_bytes // TASK_BYTES))
    storage = Storage.of(spark)
    candidates_df = reliable_checkpoint(
        splits_df.mapInArrow(
            partial(_find_candidates, storage), from_arrow_schema(CANDIDATES_SCHEMA)
        )
    )

    entries_df = _find_split_entry_offsets(
        candidates_df, max_splits=-(-max_file_bytes // split_bytes)
    )
    reachable_df = candidates_df.join(
        entries_df.withColumn("start", F.expr(f"entry - entry % {split_bytes}")),
        ["path", "start"],
    )
    reachable_df = (
        reachable_df.where("entry < end")
        .drop("exits")
        .repartition(max(core_count(spark), total_bytes // TASK_BYTES))
    )
    return reachable_df.mapInArrow(
        partial(_read_reachable_records, storage), from_arrow_schema(RECORDS_SCHEMA)
    )

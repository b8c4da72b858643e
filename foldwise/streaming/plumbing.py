"""Shared streaming utilities: resumable queries and table sinks.

Checkpoints are stored under ``_checkpoints`` in the job's output directory. Sinks write each micro-batch under
its batch id, which makes them idempotent: a batch replayed after a restart overwrites its earlier attempt.
No stream sets a watermark, because late data must never be dropped.
"""

from __future__ import annotations

import threading
from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from foldwise.runtime import core_count, get_shuffle_partitions
from foldwise.sources.store import JobOutput

# Config for state that grows with the input. Applied unless the session already sets a state store provider.
STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_CONF = {
    STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}

# Every state store commits on every micro-batch, so cap the partition count for small aggregation state.
SMALL_STATE_PARTITIONS = 64

_query_start_lock = threading.Lock()

Sink = Callable[[DataFrame, int], object]


@dataclass(frozen=True)
class StreamSpec:
    """A streaming DataFrame and its sink. Set ``state_grows`` to keep unbounded state on disk, not on the heap."""

    rows: DataFrame
    sink: Sink
    mode: str = "append"
    state_grows: bool = False


def _get_state_store_conf(spark: SparkSession, spec: StreamSpec) -> dict[str, str]:
    if spec.state_grows:
        return (
            {} if spark.conf.get(STATE_STORE_PROVIDER_KEY, None) else ROCKSDB_STATE_CONF
        )
    if spec.mode == "update":
        return {
            "spark.sql.shuffle.partitions": str(
                min(
                    get_shuffle_partitions(spark),
                    core_count(spark),
                    SMALL_STATE_PARTITIONS,
                )
            )
        }
    return {}


def _start(output: JobOutput, name: str, spec: StreamSpec) -> StreamingQuery:
    """Start the query. It copies the session config at startup, so overrides are reverted right afterwards."""
    writer = (
        spec.rows.writeStream.outputMode(spec.mode)
        .trigger(availableNow=True)
        .foreachBatch(spec.sink)
    )
    conf = output.spark.conf
    with _query_start_lock, ExitStack() as stack:
        for key, value in _get_state_store_conf(output.spark, spec).items():
            previous = conf.get(key, None)
            stack.callback(
                partial(conf.unset, key)
                if previous is None
                else partial(conf.set, key, previous)
            )
            conf.set(key, value)
        return writer.start(checkpointLocation=f"{output.folder}/_checkpoints/{name}")


def run_available_now(output: JobOutput, **specs: StreamSpec) -> None:
    """Run the streaming queries concurrently until they have processed all available data."""
    queries = []
    try:
        for name, spec in specs.items():
            queries.append(_start(output, name, spec))
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()

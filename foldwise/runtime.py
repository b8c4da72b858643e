"""Spark session setup, checkpointing and size-checked collection of small results."""

from __future__ import annotations

import gc
import hashlib
import pickle
import tempfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from foldwise.functions.sql import quoted

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_SUMMARY_ROWS = 200_000
MAX_CONCURRENT_ACTIONS = 20
PARTITION_BYTES = 128 * 2**20
SCRATCH_BYTES = 24 * 2**20
GC_FREEZE_THRESHOLD = 10_000


def get_session(master: str | None = None, **settings: str) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to ``spark-submit``."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.sql.codegen.cache.maxEntries": "1000",
        # Training and broadcasting trees serializes millions of small objects.
        "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
        "spark.kryoserializer.buffer.max": "1g",
        # When enabled, these add a round trip per codegen class lookup and per column expression, respectively.
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.appName("foldwise").config(map=defaults | settings)
    return (builder.master(master) if master else builder).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local mode falls back to a temp directory."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="foldwise-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_and_clean_shuffles(df: DataFrame) -> DataFrame:
    """Run ``reliable_checkpoint``, then remove the upstream shuffle files, which are no longer needed."""
    projected_df = df.select("*")
    checkpointed_df = reliable_checkpoint(projected_df)
    projected_df._jdf.queryExecution().toRdd().cleanShuffleDependencies(True)
    return checkpointed_df


class RollingCheckpoint:
    """Checkpointed state of an iterative job. At most two checkpoints exist at any time."""

    def __init__(self) -> None:
        self._own = None

    def advance(self, df: DataFrame) -> DataFrame:
        """Checkpoint ``df`` with ``checkpoint_and_clean_shuffles``, then delete the previous checkpoint."""
        checkpointed_df = checkpoint_and_clean_shuffles(df)
        self.release()
        self._own = checkpointed_df
        return checkpointed_df

    def release(self) -> None:
        """Delete the checkpoint written by the last ``advance``. Its DataFrame can no longer be read."""
        if self._own is not None:
            spark = self._own.sparkSession
            checkpointed_rdd = self._own._jdf.queryExecution().logical().rdd()
            checkpoint_path = spark._jvm.org.apache.hadoop.fs.Path(
                checkpointed_rdd.getCheckpointFile().get()
            )
            checkpoint_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
                checkpoint_path, True
            )
            self._own = None


def collect_summary(
    summary_df: DataFrame, max_rows: int = MAX_SUMMARY_ROWS
) -> pa.Table:
    """Collect a summary as an Arrow table, raising if it exceeds ``max_rows``.

    Its size should depend on the number of features, folds or models, not on the input row count.
    """
    table = summary_df.limit(max_rows + 1).toArrow()
    if table.num_rows > max_rows:
        raise ValueError(
            f"Expected at most {max_rows} summary rows of {summary_df.columns}; use coarser keys."
        )
    return table


def materialize_summary(summary_df: DataFrame) -> DataFrame:
    """Materialize a summary and check its size, so that it can be reused and broadcast safely."""
    return summary_df.sparkSession.createDataFrame(
        collect_summary(summary_df), summary_df.schema
    ).coalesce(1)


def create_literal_df(
    spark: SparkSession, records: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from local records, such as settings or aggregated results."""
    struct_type = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, record)) for record in records],
        to_arrow_schema(struct_type),
    )
    return spark.createDataFrame(table, struct_type).coalesce(1)


class _PickledPayload:
    """A cloudpickle wrapper that unpickles to ``value``.

    A plain broadcast would pickle this library's classes by reference, without shipping their code.
    """

    def __init__(self, value: Any) -> None:
        self._packed = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple[Callable, tuple[bytes]]:
        return pickle.loads, (self._packed,)


def broadcast_pickled(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast settings and code reused across jobs. They are deserialized once per worker, not per task."""
    return spark.sparkContext.broadcast(_PickledPayload(value))


def init_worker() -> None:
    """Reduce allocation and GC overhead in a Python worker, which runs hundreds of short tasks per training run."""
    # Freeing one large array makes the C allocator retain its pages instead of requesting new ones for every array.
    np.empty(SCRATCH_BYTES, np.uint8)
    # Spark runs garbage collection after every task. Freezing avoids rescanning the objects of loaded libraries.
    if gc.get_freeze_count() < GC_FREEZE_THRESHOLD:
        gc.freeze()


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_rows: int
) -> Iterator[pa.Table]:
    """Combine record batches into tables of at least ``min_rows`` rows. The last table may be smaller."""
    buffer, n_buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered_rows += len(batch)
        if n_buffered_rows >= min_rows:
            yield pa.Table.from_batches(buffer)
            buffer, n_buffered_rows = [], 0
    if n_buffered_rows:
        yield pa.Table.from_batches(buffer)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def run_concurrently(
    spark: SparkSession,
    *actions: Callable[[], Any],
    at_once: int = MAX_CONCURRENT_ACTIONS,
) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    if len(actions) <= 1:
        return [action() for action in actions]
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def digest(*settings: Any) -> str:
    """Return a short hash of settings and checksums that is stable across sessions."""
    return hashlib.sha256(repr(settings).encode()).hexdigest()[:32]


def compute_column_checksums(
    df: DataFrame, id_column: str = "row_id"
) -> dict[str, int]:
    """Compute an order-independent checksum per column, hashing each value with its row ID."""
    checksum_exprs = (
        f"bit_xor(xxhash64({id_column}, {quoted(name)}))" for name in df.columns
    )
    return dict(zip(df.columns, df.selectExpr(*checksum_exprs).first()))


def core_count(spark: SparkSession) -> int:
    """Return the cluster's default parallelism, used as the number of concurrent tasks."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, a proxy for the expected data volume."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))

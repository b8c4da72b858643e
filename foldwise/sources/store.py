"""Versioned table storage for job outputs.

Each write goes to a new numbered subdirectory of the table and is committed by writing its manifest.
An interrupted write therefore leaves the table unchanged, readers never see partial data, and
no job ever deletes a file. A table supports only one writer at a time.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from foldwise.functions.sql import quoted
from foldwise.runtime import run_concurrently, get_checkpoint_dir
from foldwise.sources import files

log = logging.getLogger(__name__)

MANIFEST_FILE = "_manifest.json"
TOMBSTONE_COLUMN = "_removed"
COMPACT_AFTER = 50
FORMAT_OPTIONS = {"csv": {"header": "true", "nullValue": "NaN"}}


class TableVersion(NamedTuple):
    """A committed write: either a full snapshot or a delta on top of earlier versions."""

    number: int
    is_whole: bool
    path: str

    def manifest(self, spark: SparkSession) -> dict:
        """Read this version's manifest."""
        return json.loads(files.read_text(spark, f"{self.path}/{MANIFEST_FILE}"))


@dataclass(frozen=True)
class VersionedTable:
    """A table stored as a sequence of snapshots and deltas.

    If ``keys`` is set, added rows replace all earlier rows with the same key. In a keyed Parquet table, a row
    with ``TOMBSTONE_COLUMN`` set to true deletes those earlier rows and is itself excluded from reads.
    """

    spark: SparkSession
    folder: str
    keys: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    file_format: str = "parquet"

    def versions(self) -> list[TableVersion]:
        """Return the active versions: the latest snapshot and all subsequent deltas."""
        committed_versions = {}
        for name in files.list_matching_names(
            self.spark, self.folder, f"*/{MANIFEST_FILE}"
        ):
            number, kind, _ = name.split("-")
            committed_versions[int(number)] = TableVersion(
                int(number), kind == "whole", f"{self.folder}/{name}"
            )
        snapshot_number = max(
            (
                version.number
                for version in committed_versions.values()
                if version.is_whole
            ),
            default=0,
        )
        return [
            version
            for version in committed_versions.values()
            if version.number >= snapshot_number
        ]

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return bool(self.versions())

    def replace(self, rows: DataFrame) -> VersionedTable:
        """Overwrite the table with ``rows`` by committing a new snapshot."""
        return self._write(rows, self._next_number(), "whole")

    def keep_current(
        self, stamp: str, compute_fn: Callable[[], DataFrame]
    ) -> VersionedTable:
        """Overwrite the table with ``compute_fn()`` unless its latest version has the fingerprint ``stamp``."""
        versions = self.versions()
        if versions and versions[-1].manifest(self.spark).get("stamp") == stamp:
            return self
        return self._write(compute_fn(), self._next_number(), "whole", stamp=stamp)

    def replace_files(self, write_fn: Callable[[str], dict]) -> VersionedTable:
        """Commit a snapshot of arbitrary files. ``write_fn`` writes to the given directory and returns the manifest."""
        return self._commit(write_fn, self._next_number(), "whole")

    def add(self, rows: DataFrame, batch_id: int | None = None) -> VersionedTable:
        """Append ``rows``, or upsert them if the table has keys. Replaying a streaming ``batch_id`` is idempotent."""
        number = self._next_number() if batch_id is None else batch_id + 1
        self._write(rows, number, "change")
        if number and number % COMPACT_AFTER == 0 and self._is_mostly_changes():
            self._write(self.read(), number, "whole")
        return self

    def read(self, with_replaced: bool = False) -> DataFrame:
        """Read the current rows. Schema, format and keys come from the manifest, so only the table path is needed.

        ``with_replaced`` also returns rows superseded by later upserts, which avoids a shuffle.
        """
        paths = [version.path for version in self.versions()]
        if not paths:
            raise FileNotFoundError(f"No table has been written to {self.folder}")
        manifest = json.loads(
            files.read_text(self.spark, f"{paths[-1]}/{MANIFEST_FILE}")
        )
        file_format = manifest["format"]
        keys = manifest["keys"]
        schema = StructType.fromJson(manifest["schema"])
        columns = schema.fieldNames()
        supports_tombstones = keys and file_format == "parquet"
        df = self.spark.read.load(
            [files.escape_glob(path) for path in paths],
            file_format,
            schema.add(TOMBSTONE_COLUMN, "boolean") if supports_tombstones else schema,
            ignoreInvalidPartitionPaths=True,
            **FORMAT_OPTIONS.get(file_format, {}),
        )
        if keys and len(paths) > 1 and not with_replaced:
            relative_path = F.substring_index(
                "_metadata.file_path", "/", -2 - len(manifest["partition_by"])
            )
            df = df.withColumn(
                "_version", F.substring_index(relative_path, "-", 1).cast("int")
            )
            latest_versions_df = df.groupBy(*keys).agg(
                F.max("_version").alias("_version")
            )
            df = df.join(latest_versions_df, [*keys, "_version"], "left_semi")
        return (
            df.where(f"{TOMBSTONE_COLUMN} IS NOT TRUE") if supports_tombstones else df
        ).select(*map(quoted, columns))

    def manifest_of(self, rows: DataFrame) -> dict:
        """Build the manifest for a version containing ``rows``."""
        return {
            "format": self.file_format,
            "keys": list(self.keys),
            "partition_by": list(self.partition_by),
            "schema": rows.drop(TOMBSTONE_COLUMN).schema.jsonValue(),
        }

    def _is_mostly_changes(self) -> bool:
        """Return whether the deltas together are at least as large as the base version.

        Compacting only then bounds write amplification: bytes written stay proportional to bytes added.
        """
        base_size, *delta_sizes = (
            files.size_in_bytes(self.spark, version.path) for version in self.versions()
        )
        return sum(delta_sizes) >= base_size

    def _next_number(self) -> int:
        return max((version.number + 1 for version in self.versions()), default=0)

    def _commit(
        self, write_fn: Callable[[str], dict], number: int, kind: str
    ) -> VersionedTable:
        path = f"{self.folder}/{number:08d}-{kind}-{uuid.uuid4().hex[:8]}"
        files.write_text_atomic(
            self.spark, f"{path}/{MANIFEST_FILE}", json.dumps(write_fn(path))
        )
        return self

    def _write(
        self, rows: DataFrame, number: int, kind: str, **metadata: str
    ) -> VersionedTable:
        def write_data_files(path: str) -> dict:
            writer = rows.write.format(self.file_format).options(
                **FORMAT_OPTIONS.get(self.file_format, {})
            )
            writer.partitionBy(*self.partition_by).save(path)
            return self.manifest_of(rows) | metadata

        return self._commit(write_data_files, number, kind)


class JobOutput:
    """A job's output tables. ``folder`` defaults to a new directory under the shared checkpoint directory."""

    def __init__(self, spark: SparkSession, folder: str | None, job: str) -> None:
        self.spark = spark
        self.folder = str(
            folder
            or f"{get_checkpoint_dir(spark)}/foldwise/{job}-{uuid.uuid4().hex[:12]}"
        ).rstrip("/")
        log.info("%s keeps its tables in %s", job, self.folder)

    def table(self, name: str, **table_options) -> VersionedTable:
        """Return the table ``name``. ``table_options`` may set ``keys``, ``partition_by`` and ``file_format``."""
        return VersionedTable(self.spark, f"{self.folder}/{name}", **table_options)

    def publish(self, **tables: DataFrame) -> None:
        """Write several Parquet tables concurrently, replacing the contents of each."""
        run_concurrently(
            self.spark,
            *(partial(self.table(name).replace, df) for name, df in tables.items()),
        )

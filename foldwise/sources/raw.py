"""Readers that load input tables directly from raw CSV and JSON files.

Spark skips zero-byte files when listing, so they are treated as missing.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import DoubleType, StructField, StructType

from foldwise.functions.features import FEATURES
from foldwise.functions.parsing import whole_json
from foldwise.functions.sql import to_aliased_columns, quoted, text
from foldwise.operators.ordering import with_positions
from foldwise.runtime import reliable_checkpoint
from foldwise.sources import files
from foldwise.sources.schemas import (
    HISTORY_ENTRY_SCHEMA,
    QUEUE_ENTRY_SCHEMA,
    double_columns_ddl,
)

Reader = DataFrameReader | DataStreamReader

DATASET_FILE_PATTERN = r"_data_([01]{5})(?:(?: |%20)\(1\))?\.csv$"
FILE_SCHEMA = "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
CONTROLLER_STATE_SCHEMA = f"STRUCT<start_time TIMESTAMP, stop_reason STRING, needs_review BOOLEAN, history ARRAY<{HISTORY_ENTRY_SCHEMA}>>"


def _utc_timestamp_expr(timestamp_expr: str) -> str:
    return f"convert_timezone('UTC', CAST({timestamp_expr} AS TIMESTAMP_NTZ))"


def read_csv_records(
    spark: SparkSession, paths: str | list[str], schema: StructType | str
) -> DataFrame:
    """Read CSV files, failing on any header or record that does not match ``schema``."""
    return spark.read.schema(schema).csv(
        paths, header=True, enforceSchema=False, nullValue="NaN", mode="FAILFAST"
    )


def infer_csv_schema(spark: SparkSession, path: str) -> StructType:
    """Infer a CSV schema from the header and all rows. All-null columns are typed as double."""
    df = spark.read.csv(path, header=True, inferSchema=True, nullValue="NaN")
    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    count_exprs = [f"count({quoted(name)})" for name in string_columns]
    non_null_counts = (
        dict(zip(string_columns, df.selectExpr(*count_exprs).first()))
        if string_columns
        else {}
    )
    data_types = (
        DoubleType() if non_null_counts.get(field.name) == 0 else field.dataType
        for field in df.schema
    )
    return StructType(list(map(StructField, df.columns, data_types)))


def read_indexed_records(
    spark: SparkSession,
    paths: str | list[str],
    schema: StructType | str,
    per_file: bool = False,
) -> DataFrame:
    """Read each CSV row as a ``record`` struct with its ``file``, ``modified_at`` and zero-based ``position``.

    Positions are ordered by file name, then by line. Large files are read in parallel splits.
    """
    records_df = read_csv_records(spark, paths, schema).select(
        *to_aliased_columns(
            record="struct(*)",
            file="_metadata.file_path",
            modified_at=_utc_timestamp_expr("_metadata.file_modification_time"),
            block="_metadata.file_block_start",
            read_order="monotonically_increasing_id()",
        ),
    )
    group_keys, range_columns = (
        (["file"], ["block"]) if per_file else ([], ["file", "block"])
    )
    return with_positions(
        reliable_checkpoint(records_df), group_keys, range_columns, ["read_order"]
    ).drop("block", "read_order")


def read_indexed_csv(
    spark: SparkSession, paths: str | list[str], schema: str, per_file: bool = False
) -> DataFrame:
    """Read CSV files with ``read_indexed_records`` and flatten ``record`` into top-level columns."""
    return read_indexed_records(spark, paths, schema, per_file).select(
        "record.*", "file", "modified_at", "position"
    )


def train_rows(spark: SparkSession, path: str) -> DataFrame:
    """Read a labeled CSV file, using each row's position as its ``row_id``."""
    records_df = read_indexed_csv(
        spark, path, f"{double_columns_ddl(FEATURES)}, label INT"
    )
    return reliable_checkpoint(
        records_df.selectExpr("position AS row_id", *FEATURES, "label")
    )


def exam_rows(spark: SparkSession, path: str) -> DataFrame:
    """Read an unlabeled CSV file, using each row's position as its ``row_id``."""
    records_df = read_indexed_csv(spark, path, double_columns_ddl(FEATURES))
    return reliable_checkpoint(
        records_df.selectExpr(
            "position AS row_id", *FEATURES, "modified_at AS received_at"
        )
    )


def family_rows(spark: SparkSession, folder: str) -> DataFrame:
    """A folder of ``<name>_data_<five bits>.csv``; a second download, ``... (1).csv``, may stand in for one."""
    paths_by_dataset = {}
    for name in sorted(files.list_matching_names(spark, folder, "*.csv"), key=len):
        if match := re.search(DATASET_FILE_PATTERN, name):
            paths_by_dataset.setdefault(match[1], files.escape_glob(f"{folder}/{name}"))
    records_df = read_indexed_csv(
        spark,
        list(paths_by_dataset.values()),
        f"{double_columns_ddl(FEATURES)}, label INT",
        per_file=True,
    )
    dataset_id_expr = (
        f"regexp_extract(file, {text(DATASET_FILE_PATTERN)}) AS dataset_id"
    )
    return reliable_checkpoint(
        records_df.selectExpr(
            dataset_id_expr,
            "position AS row_no",
            *FEATURES,
            "label",
            "modified_at AS loaded_at",
        )
    )


def _read_whole_text_files(
    spark: SparkSession, reader: Reader, folder: str
) -> DataFrame:
    """Read ``folder`` recursively, one row per file: relative path ``parts``, ``modified_at`` and ``file_text``."""
    files_df = (
        reader.format("binaryFile")
        .schema(FILE_SCHEMA)
        .option("recursiveFileLookup", True)
        .load(folder)
    )
    relative_path = F.substr("path", F.lit(len(files.qualify_path(spark, folder)) + 2))
    return files_df.select(
        F.split(relative_path, "/").alias("parts"),
        *to_aliased_columns(
            modified_at=_utc_timestamp_expr("modificationTime"),
            file_text="string(content)",
        ),
    )


def download_files(spark: SparkSession, reader: Reader, folder: str) -> DataFrame:
    """Read downloaded files laid out as ``<delivery>/<file>``."""
    return _read_whole_text_files(spark, reader, folder).selectExpr(
        "array_join(parts, '/') AS file_path", "modified_at AS fetched_at", "file_text"
    )


def run_files(spark: SparkSession, reader: Reader, folder: str) -> DataFrame:
    """Read experiment files laid out as ``<workspace id>/<run id>/<file>`` or ``<workspace id>/<file>``."""
    return (
        _read_whole_text_files(spark, reader, folder)
        .where("size(parts) IN (2, 3) AND try_cast(parts[0] AS BIGINT) IS NOT NULL")
        .selectExpr(
            "bigint(parts[0]) AS workspace_id",
            "IF(size(parts) = 3, parts[1], NULL) AS run_id",
            "element_at(parts, -1) AS file_name",
            "modified_at AS written_at",
            "file_text",
        )
    )


def card_pushes(spark: SparkSession, reader: Reader, folder: str) -> DataFrame:
    """Read card pushes laid out as ``<deck>/<push id>.json``, or ``<push id>.json`` for pushes without a deck."""
    pushes_df = _read_whole_text_files(spark, reader, folder).selectExpr(
        r"try_cast(regexp_extract(element_at(parts, -1), '^([0-9]+)[.]json$') AS BIGINT) AS push_id",
        "try_element_at(parts, -2) AS deck",
        "modified_at AS pushed_at",
        "file_text AS cards_json",
    )
    return pushes_df.where("push_id IS NOT NULL")


def controller_states(spark: SparkSession, folder: str) -> DataFrame:
    """Read each ``<workspace id>/state.json`` along with the optional ``queue.json`` in the same directory."""

    def file_value_expr(file_name: str, column: str) -> str:
        return f"max(IF(file_name = '{file_name}', {column}, NULL))"

    states_df = (
        run_files(spark, spark.read, folder)
        .where("run_id IS NULL")
        .groupBy("workspace_id")
        .agg(
            *to_aliased_columns(
                state=whole_json(
                    file_value_expr("state.json", "file_text"), CONTROLLER_STATE_SCHEMA
                ),
                saved_at=file_value_expr("state.json", "written_at"),
                queue=whole_json(
                    file_value_expr("queue.json", "file_text"),
                    f"ARRAY<{QUEUE_ENTRY_SCHEMA}>",
                ),
            )
        )
    )
    return states_df.where("state IS NOT NULL").selectExpr(
        "workspace_id",
        f"{_utc_timestamp_expr('state.start_time')} AS start_time",
        "saved_at",
        "state.stop_reason",
        "state.needs_review IS TRUE AS needs_review",
        "coalesce(state.history, array()) AS history",
        "coalesce(queue, array()) AS queue",
    )


# File tables have one row per file, so they also support streaming reads. Record tables are batch-only.
FILE_TABLE_READERS = {
    reader.__name__: reader for reader in (download_files, run_files, card_pushes)
}
RECORD_TABLE_READERS = {
    reader.__name__: reader
    for reader in (train_rows, exam_rows, family_rows, controller_states)
}

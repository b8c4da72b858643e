"""Input table path resolution and readers. NaN feature values are converted to null on read."""

from __future__ import annotations

from collections.abc import Sequence
from os import PathLike

from pyspark.sql import DataFrame, SparkSession

from foldwise.functions.features import FEATURES
from foldwise.functions.sql import with_derived_columns
from foldwise.runtime import core_count, reliable_checkpoint
from foldwise.sources import files, raw
from foldwise.sources.schemas import SCHEMAS
from foldwise.sources.store import VersionedTable
from foldwise.sources.text_files import SplitTextFiles, WholeTextFiles, TextFiles

DataDir = str | PathLike | Sequence[str | PathLike]

# Inputs below MIN_REPARTITION_BYTES run fastest on one core; SPLIT_BYTES is the expected row group size per task.
MIN_REPARTITION_BYTES = 256 * 2**10
SPLIT_BYTES = 128 * 2**20


def normalize_data_dirs(data_dir: DataDir) -> Sequence[str | PathLike]:
    """Return ``data_dir`` as a sequence, wrapping a single path in a list."""
    return [data_dir] if isinstance(data_dir, (str, PathLike)) else data_dir


def resolve_table_path(spark: SparkSession, data_dir: DataDir, table_name: str) -> str:
    """Return the table's ``.parquet``, ``.csv`` or directory path in the first data directory that has one."""
    data_dirs = normalize_data_dirs(data_dir)
    for path in (
        f"{folder}/{table_name}{suffix}"
        for folder in data_dirs
        for suffix in (".parquet", ".csv", "")
    ):
        if files.exists(spark, path):
            return path
    raise FileNotFoundError(
        f"The table {table_name} is absent from {', '.join(map(str, data_dirs))}. "
        "Supply it, or run the job that writes it and add that job's output folder to the data folders."
    )


def _read_path(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    if path.endswith(".parquet"):
        return spark.read.schema(SCHEMAS[table_name]).parquet(path)
    if VersionedTable(spark, path).exists():
        return VersionedTable(spark, path).read()
    if table_name in raw.FILE_TABLE_READERS:
        return raw.FILE_TABLE_READERS[table_name](spark, spark.read, path)
    if table_name in raw.RECORD_TABLE_READERS:
        return raw.RECORD_TABLE_READERS[table_name](spark, path)
    return spark.read.schema(SCHEMAS[table_name]).csv(
        path, header=True, enforceSchema=False, mode="FAILFAST"
    )


def nan_as_null(df: DataFrame, columns: Sequence[str] = FEATURES) -> DataFrame:
    """Replace NaN with null in ``columns``. Spark treats NaN as non-null and sorts it above all other values."""
    if set(columns).isdisjoint(df.columns):
        return df
    return df.selectExpr(
        *(
            f"nanvl({name}, NULL) AS {name}" if name in columns else name
            for name in df.columns
        )
    )


def read_table(
    spark: SparkSession, data_dir: DataDir, table_name: str, spread: bool = False
) -> DataFrame:
    """Read an input table with its declared schema.

    Set ``spread`` for jobs with expensive per-row work: a table too small to give every core a file split
    is repartitioned across the cores first. Larger tables are never repartitioned here.
    """
    path = resolve_table_path(spark, data_dir, table_name)
    df = _read_path(spark, path, table_name)
    return nan_as_null(_repartition_if_needed(df, path) if spread else df)


def _repartition_if_needed(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    n_cores = core_count(spark)
    has_few_files = len(df.inputFiles()) < n_cores
    if (
        has_few_files
        and MIN_REPARTITION_BYTES
        < files.size_in_bytes(spark, path)
        < n_cores * SPLIT_BYTES
    ):
        return df.repartition(n_cores)
    return df


def read_stream(
    spark: SparkSession,
    data_dir: DataDir,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read an input table as a file stream with its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table_name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = resolve_table_path(spark, data_dir, table_name)
    if not path.endswith(".parquet"):
        if table_name not in raw.FILE_TABLE_READERS:
            raise ValueError(
                f"To be read as a stream, {table_name} must arrive as Parquet files in {table_name}.parquet"
            )
        return raw.FILE_TABLE_READERS[table_name](spark, reader, path)
    parent_dir, _, basename = path.rpartition("/")
    # The streaming file source accepts a single file only as a glob; a glob also works for a directory.
    return nan_as_null(
        reader.parquet(f"{files.escape_glob(parent_dir)}/{{{basename}}}")
    )


def read_family(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Read the dataset family, repartitioned if needed for processing all features."""
    return read_table(spark, data_dir, "family_rows", spread=True)


def read_base_scores(
    spark: SparkSession, data_dir: DataDir, spread: bool = False
) -> DataFrame:
    """Read the base models' cached out-of-fold scores, renaming ``y`` to ``label``."""
    return read_table(spark, data_dir, "base_oof", spread).withColumnRenamed(
        "y", "label"
    )


def read_oof_caches(
    spark: SparkSession, data_dir: DataDir
) -> tuple[DataFrame, DataFrame]:
    """Read the cached out-of-fold scores of the five base models and of the extra ``tab`` model."""
    return read_table(spark, data_dir, "base_oof"), read_table(
        spark, data_dir, "extra_oof"
    )


def read_exam_scores(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Read exam scores, deduplicated by ``row_id``. ``tab`` comes from ``extra_exam_scores`` if that table exists."""
    scores_df = read_table(spark, data_dir, "exam_scores").dropDuplicates(["row_id"])
    try:
        return scores_df.drop("tab").join(
            read_table(spark, data_dir, "extra_exam_scores"), "row_id", "left"
        )
    except FileNotFoundError:
        return scores_df


def read_train_and_exam(
    spark: SparkSession, data_dir: DataDir, spread: bool = False
) -> DataFrame:
    """Union the training and exam rows as ``split``, ``row_id``, ``label`` (null for exam) and the features."""
    train_df, exam_df = (
        read_table(spark, data_dir, table_name, spread)
        for table_name in ("train_rows", "exam_rows")
    )
    labeled_df = train_df.selectExpr("'train' AS split", "row_id", "label", *FEATURES)
    return labeled_df.union(
        exam_df.selectExpr("'exam' AS split", "row_id", "int(NULL) AS label", *FEATURES)
    )


def _is_csv_source(spark: SparkSession, path: str, table_name: str) -> bool:
    has_custom_layout = table_name in raw.FILE_TABLE_READERS or table_name in (
        "family_rows",
        "controller_states",
    )
    return not (
        path.endswith(".parquet")
        or has_custom_layout
        or VersionedTable(spark, path).exists()
    )


def read_with_inferred_schema(
    spark: SparkSession, data_dir: DataDir, table_name: str, spread: bool = False
) -> DataFrame:
    """Read a Parquet, CSV or versioned table with its inferred or stored schema. See ``read_table`` for ``spread``."""
    path = resolve_table_path(spark, data_dir, table_name)
    if _is_csv_source(spark, path, table_name):
        df = raw.read_csv_records(spark, path, raw.infer_csv_schema(spark, path))
    else:
        df = (
            spark.read.parquet(path)
            if path.endswith(".parquet")
            else _read_path(spark, path, table_name)
        )
    return _repartition_if_needed(df, path) if spread else df


def read_with_row_id(
    spark: SparkSession, data_dir: DataDir, table_name: str
) -> DataFrame:
    """Read a table with ``read_with_inferred_schema`` and ensure it has a ``row_id``.

    A CSV file without that column uses the zero-based row position.
    """
    df = read_with_inferred_schema(spark, data_dir, table_name)
    path = resolve_table_path(spark, data_dir, table_name)
    if "row_id" in df.columns:
        return with_derived_columns(df, row_id="bigint(row_id)")
    if not _is_csv_source(spark, path, table_name):
        raise ValueError(
            f"The table {table_name} needs a column row_id; only CSV files have an order to number rows by."
        )
    return reliable_checkpoint(
        raw.read_indexed_records(spark, path, df.schema).selectExpr(
            "position AS row_id", "record.*"
        )
    )


def find_raw_files_dir(
    spark: SparkSession, data_dir: DataDir, table_name: str
) -> str | None:
    """Return the path of a table's raw files, or ``None`` for a Parquet or versioned table."""
    path = resolve_table_path(spark, data_dir, table_name)
    return (
        None
        if path.endswith(".parquet") or VersionedTable(spark, path).exists()
        else path
    )


def read_text_files(
    spark: SparkSession,
    data_dir: DataDir,
    table_name: str,
    subpaths: Sequence[str] = ("",),
) -> TextFiles:
    """Read a table of text files. Raw directories are read by byte range, optionally limited to ``subpaths``."""
    if not (raw_dir := find_raw_files_dir(spark, data_dir, table_name)):
        return WholeTextFiles(read_table(spark, data_dir, table_name, spread=True))
    depth = sum(map(bool, files.qualify_path(spark, raw_dir).split("/")))
    return SplitTextFiles(
        spark,
        [files.escape_glob(f"{raw_dir}/{path}") for path in subpaths],
        first_part=depth + 1,
    )

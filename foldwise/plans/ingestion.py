"""Jobs that ingest and profile downloaded CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foldwise.functions.features import FEATURES, missing_count
from foldwise.functions.identifiers import driving_feature, driving_value, id_number
from foldwise.functions.sql import with_derived_columns, to_aliased_columns
from foldwise.functions.statistics import pearson
from foldwise.operators import deliveries
from foldwise.runtime import run_concurrently, reliable_checkpoint
from foldwise.sources import dataset_files
from foldwise.sources.files import escape_glob
from foldwise.sources.store import TOMBSTONE_COLUMN, JobOutput
from foldwise.sources.tables import DataDir, normalize_data_dirs, read_text_files
from foldwise.sources.text_files import SplitTextFiles, TextFiles


def _select_dataset_files(
    spark: SparkSession, data_dir: DataDir
) -> tuple[TextFiles, DataFrame]:
    source = read_text_files(spark, data_dir, "download_files")
    return source, dataset_files.drop_superseded_files(
        dataset_files.parse_file_metadata(source.files)
    )


def ingest_dataset_files(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Load the downloaded files of both dataset families into one validated, typed table.

    Writes ``dataset_rows``, partitioned by family, split and dataset, and ``quarantine``. The job is idempotent:
    a rerun overwrites both tables, so it never duplicates rows.
    """
    source, files = _select_dataset_files(spark, data_dir)
    lines = reliable_checkpoint(dataset_files.validate_lines(source, files))
    parsed_df = dataset_files.parse_valid_lines(lines).hint(
        "rebalance", *dataset_files.PARTITION_COLUMNS
    )
    output = JobOutput(spark, output_dir, "ingest_dataset_files")
    table = output.table("dataset_rows", partition_by=dataset_files.PARTITION_COLUMNS)
    run_concurrently(
        spark,
        lambda: table.replace(parsed_df),
        lambda: output.publish(quarantine=dataset_files.quarantine(files, lines)),
    )
    return table.read()


def compare_families(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compare the corrupted and plain families by size, missing rate and the driving feature's label correlation."""
    source, files = _select_dataset_files(spark, data_dir)
    train = dataset_files.parse_valid_lines(
        dataset_files.validate_lines(source, files.where("split = 'train'"))
    )
    return (
        with_derived_columns(train, driver=driving_feature(), value=driving_value())
        .groupBy("family", "driver")
        .agg(
            *to_aliased_columns(
                n_datasets=f"bigint(bit_count(bit_or(shiftleft(1L, {id_number()}))))",
                n_rows="count(*)",
                positive_rate="avg(label)",
                missing_share=f"avg({missing_count(FEATURES)}) / {len(FEATURES)}",
                r_value=pearson("value", "label"),
                r_magnitude=pearson("abs(value)", "label"),
            )
        )
    )


def _upsert_delivery_summaries(
    output: JobOutput, source: TextFiles, files: DataFrame
) -> None:
    """Upsert the column summaries and file reports for ``files``, keyed by delivery name."""
    used_files = files.where("status = 'used'")
    tombstones = files.selectExpr("delivery", f"true AS {TOMBSTONE_COLUMN}").distinct()
    lines = source.lines(used_files)

    def upsert(table_name: str, df: DataFrame) -> None:
        output.table(table_name, keys=["delivery"]).add(
            df.unionByName(tombstones, allowMissingColumns=True)
        )

    run_concurrently(
        output.spark,
        lambda: upsert(
            "column_summaries", deliveries.column_summaries(used_files, lines)
        ),
        lambda: upsert("file_reports", deliveries.file_reports(files, lines)),
    )


def _refresh_profile(output: JobOutput) -> DataFrame:
    return (
        output.table("profile")
        .replace(
            deliveries.build_merged_profile(output.table("column_summaries").read())
        )
        .read()
    )


def add_csv_deliveries(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update and return the stored ``profile`` using CSV files or directories with any schema.

    A file's parent directory identifies its delivery, and its name identifies its table. Only the given files are
    read; earlier deliveries are merged from their stored ``column_summaries``. Adding a delivery again fully replaces
    its previous version. ``file_reports`` lists ignored and empty files and each file's skipped lines.
    """
    source = SplitTextFiles(
        spark,
        [escape_glob(str(path)) for path in normalize_data_dirs(data_dir)],
        first_part=-2,
    )
    output = JobOutput(spark, output_dir, "add_csv_deliveries")
    _upsert_delivery_summaries(output, source, deliveries.classify_files(source.files))
    return _refresh_profile(output)


def profile_csv_deliveries(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Profile every column of all downloaded CSV files, initialising the store that ``add_csv_deliveries`` updates.

    Backfills all but the last delivery by name, then applies the last one as a separate incremental batch.
    """
    source = read_text_files(spark, data_dir, "download_files")
    output = JobOutput(spark, output_dir, "csv_profile")
    files = deliveries.classify_files(source.files)
    is_last = files.delivery == files.selectExpr("max(delivery)").first()[0]
    for batch in (files.where(~is_last), files.where(is_last)):
        _upsert_delivery_summaries(output, source, batch)
    return _refresh_profile(output)

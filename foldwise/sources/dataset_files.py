"""Deduplication, validation and parsing of downloaded dataset files.

Files are named ``<delivery>/<family>_<kind>_<five bits>.csv``. A browser saves a duplicate download as
``... (1).csv``, which is used only if the original is missing. File and line DataFrames come from ``text_files``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from foldwise.functions import parsing
from foldwise.functions.features import FEATURES
from foldwise.functions.sql import (
    case_when,
    with_derived_columns,
    to_aliased_columns,
    text,
)
from foldwise.runtime import union_all
from foldwise.sources.schemas import double_columns_ddl
from foldwise.sources.text_files import TextFiles

FILE_KEY = ("delivery", "family", "split", "dataset_id")
PARTITION_COLUMNS = ("family", "split", "dataset_id")

PATH_PATTERN = r"\A([^/]+)/(rough|plain)_(data|exam)_([01]{5})( \(1\))?\.csv\z"
HAS_DATASET_NAME = f"file_path RLIKE {text(PATH_PATTERN)}"
IS_DUPLICATE_DOWNLOAD = "endswith(file_path, ' (1).csv')"

# Column names per family; exam files omit the final label column.
COLUMNS_BY_FAMILY = {
    "rough": (*FEATURES, "label"),
    "plain": (*(f"feat_{index:02d}" for index in range(len(FEATURES))), "target"),
}
LINE_SCHEMA = f"{double_columns_ddl(FEATURES)}, label INT"

_CELL_PATTERN = f"(?:{parsing.DECIMAL_PATTERN}|NaN)?+"
_FEATURE_CELLS_PATTERN = (
    rf"\A{_CELL_PATTERN}(?:,{_CELL_PATTERN}){{{len(FEATURES) - 1}}}"
)
VALID_LINE_PATTERNS = {
    "train": rf"{_FEATURE_CELLS_PATTERN},[01]\z",
    "exam": rf"{_FEATURE_CELLS_PATTERN}\z",
}


def parse_file_metadata(downloads_df: DataFrame) -> DataFrame:
    """Filter to dataset files, extract metadata from their paths and validate their headers."""

    def path_group_expr(group: int) -> str:
        return f"regexp_extract(file_path, {text(PATH_PATTERN)}, {group})"

    expected_headers = {
        f"{family} {split}": text(",".join(names))
        for family, columns in COLUMNS_BY_FAMILY.items()
        for split, names in (("train", columns), ("exam", columns[:-1]))
    }
    return with_derived_columns(
        downloads_df.where(HAS_DATASET_NAME),
        delivery=path_group_expr(1),
        family=path_group_expr(2),
        split=f"IF({path_group_expr(3)} = 'data', 'train', 'exam')",
        dataset_id=path_group_expr(4),
        header_ok=f"header = {case_when("concat(family, ' ', split)", expected_headers)}",
    )


def drop_superseded_files(
    files_df: DataFrame, loaded_df: DataFrame | None = None
) -> DataFrame:
    """Drop the second downloads whose original is among ``files`` or was ``loaded`` before.

    Only second downloads take part in the join, so the text of an original is never shuffled.
    """
    original_keys_df = union_all(
        df.where(f"NOT {IS_DUPLICATE_DOWNLOAD}").select(*FILE_KEY)
        for df in (files_df, loaded_df)
        if df is not None
    )
    fallback_files_df = files_df.where(IS_DUPLICATE_DOWNLOAD).join(
        original_keys_df, list(FILE_KEY), "left_anti"
    )
    return files_df.where(f"NOT {IS_DUPLICATE_DOWNLOAD}").unionByName(fallback_files_df)


def validate_lines(source: TextFiles, files_df: DataFrame) -> DataFrame:
    """Return the non-empty data lines of files with a valid header, with ``line_no``, ``row_no`` and ``is_good``."""
    lines_df = source.lines(files_df.where("header_ok")).select(
        *FILE_KEY, "file_path", "line_no", "row_no", "line"
    )
    return with_derived_columns(
        lines_df,
        is_good=case_when(
            "split",
            {
                split: f"line RLIKE {text(pattern)}"
                for split, pattern in VALID_LINE_PATTERNS.items()
            },
        ),
    )


def filter_lines_by_files(
    selected_files_df: DataFrame, lines_df: DataFrame
) -> DataFrame:
    """The lines of the files that ``without_superseded`` has ``chosen``. Only second downloads need the join."""
    fallback_lines_df = lines_df.where(IS_DUPLICATE_DOWNLOAD).join(
        selected_files_df, "file_path", "left_semi"
    )
    return lines_df.where(f"NOT {IS_DUPLICATE_DOWNLOAD}").unionByName(fallback_lines_df)


def parse_valid_lines(lines_df: DataFrame) -> DataFrame:
    """Parse valid lines into features and ``label``, using one schema for both families and null for missing values."""
    parsed_df = with_derived_columns(
        lines_df.where("is_good"), cells=f"from_csv(line, {text(LINE_SCHEMA)})"
    )
    feature_exprs = (
        f"nanvl(cells.{feature}, NULL) AS {feature}" for feature in FEATURES
    )
    return parsed_df.selectExpr(*FILE_KEY, "row_no", *feature_exprs, "cells.label")


def quarantine(files_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Return rejected files and invalid lines as ``file_path``, ``line_no``, ``reason`` and the offending ``line``."""
    rejection_columns = to_aliased_columns(
        line_no="header_no",
        line="header",
        reason="IF(header = '', 'empty file', 'unexpected header')",
    )
    rejected_files_df = files_df.where("NOT header_ok").select(
        "file_path", *rejection_columns
    )
    reason = f"""CASE WHEN size(split(line, ',')) != {len(FEATURES)} + int(split = 'train') THEN 'wrong number of cells'
                      WHEN line RLIKE {text(_FEATURE_CELLS_PATTERN + ',')} THEN 'label is not 0 or 1'
                      ELSE 'feature is not a number' END"""
    invalid_lines_df = lines_df.where("NOT is_good").select(
        "file_path", "line_no", *to_aliased_columns(reason=reason), "line"
    )
    return invalid_lines_df.unionByName(rejected_files_df)


def load_status(files_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Return each file's header status and its counts of valid (``n_good``) and invalid (``n_bad``) lines."""
    counts_df = lines_df.groupBy("file_path").agg(
        *to_aliased_columns(n_good="count_if(is_good)", n_bad="count_if(NOT is_good)")
    )
    status_df = (
        files_df.drop("file_text")
        .join(counts_df, "file_path", "left")
        .fillna(0, ["n_good", "n_bad"])
    )
    return status_df.select(*FILE_KEY, "file_path", "header_ok", "n_good", "n_bad")

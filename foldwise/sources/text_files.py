"""Permissive readers for text files with a header. No line is rejected, and each carries its line number and header.

Lines end in LF or CRLF, and a file's header is its first non-empty line. Both readers expose a ``files`` DataFrame
with ``file_path``, ``header`` ('' for an empty file) and ``header_no``. Filter it or add columns as needed, then
pass it to ``lines``, which returns the non-empty lines after the header. Each line has its file's columns, a
1-based ``line_no`` within the file, and a 0-based ``row_no`` among the file's data lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions import parsing
from foldwise.functions.sql import with_derived_columns, to_aliased_columns, over
from foldwise.runtime import reliable_checkpoint, create_literal_df

MAX_BROADCAST_BYTES = 32 * 2**20
SPLIT_SUMMARY_BYTES = 200


class WholeTextFiles:
    """Reader for files stored as ``file_path`` and ``file_text`` rows. Each is split into lines by a single task."""

    def __init__(self, texts_df: DataFrame) -> None:
        leading_newlines = r"regexp_extract(file_text, '\\A(?:\r?\n)*+', 0)"
        self.files = with_derived_columns(
            texts_df,
            header=r"regexp_extract(file_text, '\\A(?:\r?\n)*+([^\n]*?)(?:\r?\n|\\z)')",
            header_no=f"bigint(size({parsing.lines(leading_newlines)}))",
        )

    def lines(self, files: DataFrame) -> DataFrame:
        numbered = f"transform({parsing.lines('file_text')}, (line, at) -> named_struct('no', at + 1L, 'text', line))"
        non_empty = f"filter({numbered}, entry -> entry.text != '')"
        file_cols = files.drop("file_text").columns
        lines = files.selectExpr(
            *file_cols, f"posexplode({non_empty}) AS (position, entry)"
        ).where("position > 0")
        return lines.selectExpr(
            *file_cols,
            "entry.no AS line_no",
            "position - 1L AS row_no",
            "entry.text AS line",
        )


class SplitTextFiles:
    """Reader for all files at or under ``paths``. Reads byte-range splits in parallel without shuffling lines.

    Each split is summarized in one row holding its line counts and first line. These summaries determine each
    split's file header and line offset. ``file_path`` is the path starting at component ``first_part``, which is
    1-based or, if negative, counted from the end. A byte order mark and a CR at the very end of a file are dropped.
    """

    def __init__(
        self, spark: SparkSession, paths: Sequence[str], first_part: int
    ) -> None:
        raw_df = spark.read.text(list(paths), lineSep="\n", recursiveFileLookup=True)
        split_cols = {
            "file": "_metadata.file_path",
            "start": "_metadata.file_block_start",
        }
        checkpointed_df = reliable_checkpoint(
            raw_df.select(
                "value",
                *to_aliased_columns(
                    **split_cols, read_no="monotonically_increasing_id()"
                ),
            )
        )
        self._lines = with_derived_columns(
            checkpointed_df,
            line=r"IF(endswith(value, '\r'), left(value, length(value) - 1), value)",
        )
        self._filled = with_derived_columns(
            self._lines.where("line != ''"), filled_no="monotonically_increasing_id()"
        )
        self._ranges = reliable_checkpoint(self._summed_up())

        input_files = create_literal_df(spark, zip(raw_df.inputFiles()), "file STRING")
        headers = self._ranges.select("file", "header", "header_no").distinct()
        self.files = (
            input_files.select(_path_parts())
            .join(headers.select("*", _path_parts()), "parts", "left")
            .fillna({"header": "", "header_no": 1})
            .selectExpr(
                f"array_join(slice(parts, {first_part}, size(parts)), '/') AS file_path",
                *headers.columns,
            )
        )

    def _summed_up(self) -> DataFrame:
        line_aggs = to_aliased_columns(first_read="min(read_no)", n_read="count(*)")
        non_empty_aggs = to_aliased_columns(
            first_filled="min(filled_no)",
            n_filled="count(*)",
            first="min(struct(read_no, line))",
        )
        splits = self._lines.groupBy("file", "start").agg(*line_aggs)
        splits = splits.join(
            self._filled.groupBy("file", "start").agg(*non_empty_aggs),
            ["file", "start"],
            "left",
        )
        running_window = over(["file"], "start")
        splits = with_derived_columns(
            splits,
            line_shift=f"sum(n_read) {running_window} - n_read - first_read + 1",
            row_shift=f"sum(n_filled) {running_window} - n_filled - first_filled - 1",
        )
        header_candidate = "IF(first IS NULL, NULL, struct(first.read_no + line_shift AS header_no, first.line AS header))"
        splits = with_derived_columns(
            splits, first=f"min({header_candidate}) {over(['file'])}"
        )
        return splits.select("file", "start", "line_shift", "row_shift", "first.*")

    def lines(self, files: DataFrame) -> DataFrame:
        splits = files.join(self._ranges.drop("header", "header_no"), "file")
        estimated_bytes = f"sum({SPLIT_SUMMARY_BYTES} + 2 * octet_length(concat_ws('', file, header)))"
        if (
            self._ranges.selectExpr(estimated_bytes).first()[0] or 0
        ) <= MAX_BROADCAST_BYTES:
            splits = F.broadcast(splits)
        lines = self._filled.join(splits, ["file", "start"])
        numbering_exprs = (
            "read_no + line_shift AS line_no",
            "filled_no + row_shift AS row_no",
        )
        return lines.selectExpr(*files.columns, *numbering_exprs, "line").where(
            "row_no >= 0"
        )


def _path_parts() -> Column:
    return F.expr(
        "array_remove(split(url_decode(replace(file, '+', '%2B')), '/'), '') AS parts"
    )


TextFiles = WholeTextFiles | SplitTextFiles

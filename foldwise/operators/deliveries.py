"""Profile deliveries of CSV files with arbitrary schemas, using summaries that can be persisted and merged.

File paths have the form ``<delivery>/<table>.csv``. Fields are parsed without quote handling or trimming. Each delivery
is aggregated once into counts, moments and a quantile sketch per table and column, and the profile is computed from
those summaries alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from foldwise.functions.parsing import DECIMAL_PATTERN
from foldwise.functions.sql import with_derived_columns, to_aliased_columns, text
from foldwise.operators import sketches

COLUMN_KEY = ("table_name", "column_name")
SKETCH_ACCURACY = 2000

_FIELD_COUNT_MATCHES_HEADER = "size(split(line, ',')) = size(split(header, ','))"
_COUNT_COLUMNS = ("n_present", "n_missing", "n_other")


def classify_files(files: DataFrame) -> DataFrame:
    """Add each file's ``delivery``, ``table_name`` and ``status``: 'used', 'empty', or the reason it is ignored.

    A duplicate download, ``<table> (1).csv``, is used only if the original file is missing.
    """
    classified = with_derived_columns(
        files,
        delivery="substring_index(file_path, '/', 1)",
        table_name=r"regexp_replace(substring_index(file_path, '/', -1), '( \\(1\\))?\\.csv\\z', '')",
        status="IF(endswith(file_path, '.csv'), IF(header = '', 'empty', 'used'), 'not a CSV file')",
    )
    # Join only the duplicate downloads to avoid shuffling the contents of the other files.
    is_duplicate = "endswith(file_path, ' (1).csv')"
    superseded_paths = files.where("endswith(file_path, '.csv')").selectExpr(
        "concat(left(file_path, length(file_path) - 4), ' (1).csv') AS file_path",
        "true AS is_superseded",
    )
    duplicates = classified.where(is_duplicate).join(
        superseded_paths.distinct(), "file_path", "left"
    )
    duplicates = with_derived_columns(
        duplicates, status="IF(is_superseded, 'second download', status)"
    ).drop("is_superseded")
    return classified.where(f"NOT {is_duplicate}").unionByName(duplicates)


def file_reports(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each file's ``status``, its valid line count, and the number of lines skipped for a wrong field count."""
    count_exprs = to_aliased_columns(
        n_lines=f"count_if({_FIELD_COUNT_MATCHES_HEADER})",
        n_skipped=f"count_if(NOT {_FIELD_COUNT_MATCHES_HEADER})",
    )
    line_counts = lines.groupBy("file_path").agg(*count_exprs)
    reports = files.select("delivery", "file_path", "status").join(
        line_counts, "file_path", "left"
    )
    return reports.fillna(0, ["n_lines", "n_skipped"])


def _merge_summaries(summaries: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Merge partial summaries into one row per ``keys``.

    Sums of squared deviations are recentred on the pooled mean (Chan et al., 1983), which keeps them numerically
    stable for values with a large offset.
    """
    totals = summaries.groupBy(*keys).agg(
        *to_aliased_columns(
            **{name: f"sum({name})" for name in _COUNT_COLUMNS},
            min_value="min(min_value)",
            max_value="max(max_value)",
            sketch=sketches.merge_sketches_agg("sketch", SKETCH_ACCURACY),
            parts="collect_list(struct(n_present AS n, mean, squares)) FILTER (WHERE n_present > 0)",
        )
    )
    mean_offset_expr = "aggregate(parts, 0D, (total, part) -> total + part.n / n_present * (part.mean - get(parts, 0).mean))"
    squares_expr = "aggregate(parts, 0D, (total, part) -> total + part.squares + part.n * pow(part.mean - mean, 2))"
    return with_derived_columns(
        with_derived_columns(totals, mean=f"get(parts, 0).mean + {mean_offset_expr}"),
        squares=squares_expr,
    ).drop("parts")


def column_summaries(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Summarise every column that appears in a header, per delivery and table.

    Each summary holds counts, min, max, mean, the sum of squared deviations (``squares``) and a quantile ``sketch``.
    """
    fields_expr = "zip_with(split(header, ','), split(line, ','), (column_name, cell) -> struct(column_name, cell))"
    cells = lines.where(_FIELD_COUNT_MATCHES_HEADER).selectExpr(
        "delivery", "table_name", f"inline({fields_expr}) AS (column_name, cell)"
    )
    header_columns = files.selectExpr(
        "delivery",
        "table_name",
        "explode(split(header, ',')) AS column_name",
        "NULL AS cell",
    )
    parsed = with_derived_columns(
        cells.union(header_columns),
        number=f"IF(cell RLIKE {text(rf'\A{DECIMAL_PATTERN}\z')}, double(cell), NULL)",
    )
    values = with_derived_columns(
        parsed,
        value="IF(abs(number) < double('inf'), number, NULL)",
        merger=f"spark_partition_id() DIV {sketches.FAN_IN}",
    )
    agg_exprs = to_aliased_columns(
        n_present="count(value)",
        n_missing="count_if(cell IN ('', 'NaN'))",
        n_other="count_if(value IS NULL AND cell NOT IN ('', 'NaN'))",
        min_value="min(value)",
        max_value="max(value)",
        sketch=sketches.sketch_agg("value", SKETCH_ACCURACY),
        mean="avg(value)",
        squares="var_pop(value) * count(value)",
    )
    return _merge_summaries(
        values.groupBy("delivery", *COLUMN_KEY, "merger").agg(*agg_exprs),
        ["delivery", *COLUMN_KEY],
    )


def build_merged_profile(summaries: DataFrame) -> DataFrame:
    """Merge the summaries of all deliveries into one profile row per table and column.

    All statistics are exact except the quartiles, which have a relative rank error of at most 0.001.
    """
    merge_bucket = to_aliased_columns(
        merger=f"pmod(xxhash64(delivery), {sketches.FAN_IN})"
    )
    merged = _merge_summaries(
        _merge_summaries(summaries, [*COLUMN_KEY, *merge_bucket]), COLUMN_KEY
    )
    return with_derived_columns(
        merged, quartiles=sketches.quantiles("sketch", [0.25, 0.5, 0.75])
    ).selectExpr(
        *COLUMN_KEY,
        *_COUNT_COLUMNS,
        "IF(min_value = max_value, min_value, mean) AS mean",
        "sqrt(IF(min_value = max_value, 0, squares) / IF(n_present > 1, n_present - 1, NULL)) AS std",
        *(
            "min_value",
            "quartiles[0] AS q1",
            "quartiles[1] AS median",
            "quartiles[2] AS q3",
            "max_value",
        ),
    )

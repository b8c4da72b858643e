"""Parsers for experiment files, which are stored as one row per file version.

Only the latest version of a file is used. If it is unreadable, the file is treated as missing;
there is no fallback to an older version.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from foldwise.functions import parsing
from foldwise.functions.sql import with_derived_columns, to_aliased_columns, text
from foldwise.sources.schemas import QUEUE_ENTRY_SCHEMA

RUN_KEY = ("workspace_id", "run_id")

METRICS_SCHEMA = (
    "STRUCT<phase STRING, n_folds INT, baseline_mean DOUBLE, baseline_std DOUBLE, candidate_mean DOUBLE, "
    "candidate_std DOUBLE, fold_deltas ARRAY<DOUBLE>, oof_corr_max DOUBLE, oof_corr_per_col ARRAY<DOUBLE>>"
)
CONFIG_SCHEMA = (
    "STRUCT<id STRING, experiment_type STRING, hypothesis_short STRING, timeout_s INT>"
)
FOLD_SCORE_SCHEMA = "fold INT, f1_baseline DOUBLE, f1_candidate DOUBLE, delta DOUBLE"
LEADERBOARD_COLUMN_TYPES = {
    "run_id": "STRING",
    "hypothesis": "STRING",
    "dev_delta": "DOUBLE",
    "dev_se": "DOUBLE",
    "conf_delta": "DOUBLE",
    "conf_se": "DOUBLE",
    "decision": "STRING",
}


class FileType(NamedTuple):
    """A file name and its parser, which maps a SQL expression for the raw text to one for the parsed content."""

    file_name: str
    read: Callable[[str], str]


FILE_TYPES = {
    "config": FileType(
        "config.json", partial(parsing.whole_json, schema=CONFIG_SCHEMA)
    ),
    "dev": FileType(
        "dev_metrics.json", partial(parsing.whole_json, schema=METRICS_SCHEMA)
    ),
    "conf": FileType(
        "conf_metrics.json", partial(parsing.whole_json, schema=METRICS_SCHEMA)
    ),
    "planned": FileType(
        "proposals.json",
        partial(
            parsing.whole_json, schema=f"STRUCT<proposals ARRAY<{QUEUE_ENTRY_SCHEMA}>>"
        ),
    ),
    "tuned": FileType(
        "tuned_params.json",
        partial(parsing.whole_json, schema="MAP<STRING, MAP<STRING, DOUBLE>>"),
    ),
    "fold_scores": FileType(
        "fold_scores.csv", partial(parsing.csv_records, schema=FOLD_SCORE_SCHEMA)
    ),
    "correlations": FileType(
        "oof_correlation.csv",
        partial(parsing.csv_records, schema="col STRING, pearson_r DOUBLE"),
    ),
    "board": FileType("LEADERBOARD.md", parsing.lines),
}

IS_UNREADABLE = f"(endswith(file_name, '.json') AND {parsing.whole_json('file_text', 'VARIANT')} IS NULL)"


def filter_by_file_type(run_files_df: DataFrame, *file_types: str) -> DataFrame:
    """Return all versions of the files of the given types."""
    return run_files_df.where(
        f"file_name IN ({', '.join(text(FILE_TYPES[file_type].file_name) for file_type in file_types)})"
    )


def get_latest_contents(run_files_df: DataFrame, *file_types: str) -> DataFrame:
    """Return the latest parsed contents per workspace and run, with one column per file type (null if missing).

    Workspace-level files have a null ``run_id``. Also supports streaming DataFrames.
    """
    content_exprs = {}
    for file_type in file_types:
        matches_type = f"file_name = {text(FILE_TYPES[file_type].file_name)}"
        content_exprs[file_type] = FILE_TYPES[file_type].read(
            f"max_by(IF({matches_type}, file_text, NULL), IF({matches_type}, written_at, NULL))"
        )
    return run_files_df.groupBy(*RUN_KEY).agg(*to_aliased_columns(**content_exprs))


def get_latest_versions(run_files_df: DataFrame) -> DataFrame:
    """Return one row per file with its latest ``written_at`` and ``is_unreadable``, plus an ``is_rewritten`` flag."""
    return (
        with_derived_columns(run_files_df, is_unreadable=IS_UNREADABLE)
        .groupBy(*RUN_KEY, "file_name")
        .agg(
            *to_aliased_columns(
                written_at="max(written_at)",
                is_rewritten="min(written_at) < max(written_at)",
                is_unreadable="max_by(is_unreadable, written_at)",
            )
        )
    )


def unreadable_files(run_files_df: DataFrame) -> DataFrame:
    """Return the JSON files whose latest version is empty or malformed."""
    return (
        get_latest_versions(run_files_df)
        .where("is_unreadable")
        .select(*RUN_KEY, "file_name", "written_at")
    )


def parse_leaderboard_entries(run_files_df: DataFrame) -> DataFrame:
    """Parse each workspace's Markdown leaderboard, keeping the last line per run and the first seven columns."""
    leaderboards_df = get_latest_contents(
        filter_by_file_type(run_files_df, "board"), "board"
    )
    lines_df = leaderboards_df.selectExpr(
        "workspace_id", "posexplode(board) AS (line_no, line)"
    ).where("line RLIKE '^[|] [0-9]'")
    cell_exprs = {
        name: f"try_cast(nullif(trim(get(cells, {position})), '—') AS {data_type})"
        for position, (name, data_type) in enumerate(
            LEADERBOARD_COLUMN_TYPES.items(), 1
        )
    }
    entries_df = with_derived_columns(lines_df, cells="split(line, '[|]')").select(
        "workspace_id", "line_no", *to_aliased_columns(**cell_exprs)
    )
    value_columns = ", ".join(
        name for name in LEADERBOARD_COLUMN_TYPES if name != "run_id"
    )
    return (
        entries_df.groupBy(*RUN_KEY)
        .agg(*to_aliased_columns(entry=f"max_by(struct({value_columns}), line_no)"))
        .select(*RUN_KEY, "entry.*")
    )


def parse_tuned_parameters(run_files_df: DataFrame) -> DataFrame:
    """Parse each workspace's tuned parameters into one row per model and parameter, with the model's ``oof_f1``."""
    models_df = get_latest_contents(
        filter_by_file_type(run_files_df, "tuned"), "tuned"
    ).selectExpr(
        "workspace_id",
        "try_element_at(tuned, 'oof_f1') AS scores",
        "explode(tuned) AS (model, parameters)",
    )
    return models_df.where("model != 'oof_f1'").selectExpr(
        "workspace_id",
        "model",
        "explode(parameters) AS (param_name, param_value)",
        "try_element_at(scores, model) AS oof_f1",
    )

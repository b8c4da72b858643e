"""Input table schemas and the names of the models with cached scores."""

from __future__ import annotations

from collections.abc import Sequence

from foldwise.functions.features import FEATURES

BASE_MODELS = ("xgb", "lgbm", "cat", "mlp", "rf")
BOOSTERS = BASE_MODELS[:3]
ALL_MODELS = (*BASE_MODELS, "tab")


def double_columns_ddl(columns: Sequence[str]) -> str:
    """Build a DDL schema string that declares each column as DOUBLE."""
    return ", ".join(f"{name} DOUBLE" for name in columns)


HISTORY_ENTRY_SCHEMA = (
    "STRUCT<run_id STRING, hypothesis_short STRING, experiment_type STRING, delta_dev DOUBLE, delta_se_dev DOUBLE, "
    "delta_conf DOUBLE, delta_se_conf DOUBLE, oof_corr_max DOUBLE, runtime_s DOUBLE, decision STRING, reason STRING>"
)
QUEUE_ENTRY_SCHEMA = "STRUCT<id STRING, priority INT, type STRING, hypothesis_short STRING, timeout_s INT, expected_runtime STRING>"

SCHEMAS = {
    "train_rows": f"row_id BIGINT, {double_columns_ddl(FEATURES)}, label INT",
    "exam_rows": f"row_id BIGINT, {double_columns_ddl(FEATURES)}, received_at TIMESTAMP_NTZ",
    "family_rows": f"dataset_id STRING, row_no BIGINT, {double_columns_ddl(FEATURES)}, label INT, loaded_at TIMESTAMP_NTZ",
    "download_files": "file_path STRING, fetched_at TIMESTAMP_NTZ, file_text STRING",
    "base_oof": f"row_id BIGINT, {double_columns_ddl(BASE_MODELS)}, y INT",
    "extra_oof": "row_id BIGINT, tab DOUBLE, y INT",
    "exam_scores": f"row_id BIGINT, {double_columns_ddl(ALL_MODELS)}, scored_at TIMESTAMP_NTZ",
    "extra_exam_scores": "row_id BIGINT, tab DOUBLE",
    "candidate_oof": "run_id STRING, row_id BIGINT, scores ARRAY<DOUBLE>",
    "run_files": "workspace_id BIGINT, run_id STRING, file_name STRING, written_at TIMESTAMP_NTZ, file_text STRING",
    "controller_states": (
        "workspace_id BIGINT, start_time TIMESTAMP_NTZ, saved_at TIMESTAMP_NTZ, stop_reason STRING, "
        f"needs_review BOOLEAN, history ARRAY<{HISTORY_ENTRY_SCHEMA}>, queue ARRAY<{QUEUE_ENTRY_SCHEMA}>"
    ),
    "card_pushes": "push_id BIGINT, deck STRING, pushed_at TIMESTAMP_NTZ, cards_json STRING",
    "deck_notes": "note_id BIGINT, deck STRING, front STRING, back STRING, tags ARRAY<STRING>",
    "network_weights": (
        "checkpoint_id BIGINT, input_set STRING, weights_1 ARRAY<DOUBLE>, biases_1 ARRAY<DOUBLE>, "
        "weights_2 ARRAY<DOUBLE>, biases_2 ARRAY<DOUBLE>"
    ),
}

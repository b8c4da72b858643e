"""Build gate decisions, leaderboards and catalogues from experiment run files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from foldwise.functions import gates, identifiers
from foldwise.functions.sql import with_derived_columns, to_aliased_columns
from foldwise.runtime import union_all
from foldwise.sources.run_files import (
    LEADERBOARD_COLUMN_TYPES,
    RUN_KEY,
    get_latest_contents,
    get_latest_versions,
    filter_by_file_type,
)

GATE_METRICS = ("dev_delta", "dev_se", "conf_delta", "conf_se", "collapses")
HYPOTHESIS_LENGTH = 40

ALL_GATE_RULES = (
    gates.LEAKED,
    gates.TOO_WEAK,
    gates.UNCONFIRMED,
    gates.CONFIRMED,
    gates.NOT_CONFIRMED,
)
CONFIRMATION_FIRST_RULES = (
    gates.CONFIRMED,
    gates.NOT_CONFIRMED,
    gates.TOO_WEAK,
    gates.UNCONFIRMED,
)


def get_run_contents(run_files_df: DataFrame, *file_types: str) -> DataFrame:
    """Return the latest file contents for each run that has a file of one of ``file_types``."""
    return get_latest_contents(
        filter_by_file_type(run_files_df, *file_types).where("run_id IS NOT NULL"),
        *file_types,
    )


def apply_gates(runs_df: DataFrame, rules: Sequence[gates.Rule]) -> DataFrame:
    """Add gate metrics derived from ``dev`` and ``conf``, and the ``decision`` and ``reason`` given by ``rules``."""
    return with_derived_columns(
        runs_df,
        candidate_mean="dev.candidate_mean",
        corr_max="dev.oof_corr_max",
        **gates.delta_figures("dev.fold_deltas", "conf.fold_deltas"),
        **gates.verdict(rules),
    )


def decisions(run_files_df: DataFrame) -> DataFrame:
    """Apply all gates to each run with metric files. ``is_evaluated`` is true if its development metrics are readable."""
    runs_df = apply_gates(get_run_contents(run_files_df, "dev", "conf"), ALL_GATE_RULES)
    return runs_df.selectExpr(
        *RUN_KEY, *GATE_METRICS, "decision", "dev IS NOT NULL AS is_evaluated"
    )


def build_leaderboard_entries(run_files_df: DataFrame) -> DataFrame:
    """Build a leaderboard entry for every run with development metrics."""
    runs_df = apply_gates(
        get_run_contents(run_files_df, "dev", "conf", "config").where(
            "dev IS NOT NULL"
        ),
        CONFIRMATION_FIRST_RULES,
    )
    hypothesis = f"trim(left(config.hypothesis_short, {HYPOTHESIS_LENGTH}))"
    return with_derived_columns(runs_df, hypothesis=hypothesis).select(
        "workspace_id", *LEADERBOARD_COLUMN_TYPES
    )


def merge_leaderboards(*leaderboards: DataFrame) -> DataFrame:
    """Union and deduplicate by workspace and run, keeping the whole entry from the last leaderboard that has it."""
    entry_fields = ", ".join(
        name for name in LEADERBOARD_COLUMN_TYPES if name != "run_id"
    )
    combined_df = union_all(
        df.selectExpr(
            *RUN_KEY, f"struct({entry_fields}) AS entry", f"{priority} AS age"
        )
        for priority, df in enumerate(leaderboards)
    )
    return (
        combined_df.groupBy(*RUN_KEY)
        .agg(*to_aliased_columns(entry="max_by(entry, age)"))
        .select(*RUN_KEY, "entry.*")
    )


def with_best(entries: DataFrame) -> DataFrame:
    """Add ``is_best``, flagging the ``KEEP`` run with the highest ``conf_delta`` in each workspace.

    Uses an aggregate and a join because a window would shuffle all runs of a large workspace into one task.
    """
    accepted_by_workspace = entries.where("decision = 'KEEP'").groupBy("workspace_id")
    best_df = accepted_by_workspace.agg(
        *to_aliased_columns(
            run_id="min_by(run_id, struct(conf_delta IS NULL, -conf_delta, run_id))",
            is_best="true",
        )
    )
    return with_derived_columns(
        entries.join(best_df, list(RUN_KEY), "left"), is_best="is_best IS TRUE"
    )


def fold_deltas(run_files_df: DataFrame) -> DataFrame:
    """Return one row per run, phase and evaluated fold. Confirmatory folds include both F1 scores from the run's CSV."""
    phases_df = get_run_contents(run_files_df, "dev", "conf", "fold_scores").selectExpr(
        *RUN_KEY,
        """inline(array(struct('development' AS phase, dev.fold_deltas AS deltas, NULL AS lines),
                        struct('confirmatory' AS phase, conf.fold_deltas AS deltas, fold_scores AS lines)))""",
    )
    folds_df = phases_df.selectExpr(
        *RUN_KEY, "phase", "lines", "posexplode(deltas) AS (fold, delta)"
    )
    matched_df = with_derived_columns(
        folds_df, line="get(lines, int(array_position(lines.fold, fold)) - 1)"
    )
    return matched_df.select(
        *RUN_KEY, "phase", "fold", "delta", "line.f1_baseline", "line.f1_candidate"
    )


def build_catalogue(run_files_df: DataFrame) -> DataFrame:
    """Return one row per run with its file status counts, configuration and most correlated base model."""
    file_stats_df = (
        get_latest_versions(run_files_df.where("run_id IS NOT NULL"))
        .groupBy(*RUN_KEY)
        .agg(
            *to_aliased_columns(
                run_date=identifiers.run_date("run_id"),
                slug=identifiers.run_slug("run_id"),
                n_files="int(count(*))",
                n_rewritten="int(count_if(is_rewritten))",
                n_unreadable="int(count_if(is_unreadable))",
            )
        )
    )
    most_correlated = "get(correlations, int(array_position(correlations.pearson_r, array_max(correlations.pearson_r))) - 1)"
    details_df = get_run_contents(run_files_df, "config", "correlations").selectExpr(
        *RUN_KEY,
        "config.experiment_type",
        "config.timeout_s",
        f"{most_correlated}.col AS closest_model",
        f"{most_correlated}.pearson_r AS closest_r",
    )
    return file_stats_df.join(details_df, list(RUN_KEY), "left")

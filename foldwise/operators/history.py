"""Track the state of each workspace's experiment loop: counters, stop rules, history and queue."""

from __future__ import annotations

from pyspark.sql import DataFrame

from foldwise.functions import gates
from foldwise.functions.identifiers import run_slug
from foldwise.functions.sql import (
    with_derived_columns,
    to_aliased_columns,
    number,
    over,
)
from foldwise.operators.ordering import with_positions
from foldwise.operators.runs import apply_gates, get_run_contents
from foldwise.runtime import reliable_checkpoint
from foldwise.sources.run_files import RUN_KEY

# A loop stops as soon as it hits any of these limits.
MAX_EXPERIMENTS = 20
MAX_ERROR_STREAK = 5
MAX_WITHOUT_PROGRESS = 8
MAX_HOURS = 6
TARGET_F1 = 0.70

REVIEW_ERROR_STREAK = 3

LOOP_GATE_RULES = (
    gates.Rule("dev IS NULL", "ERROR", "development metrics are absent or unreadable"),
    gates.LEAKED,
    gates.TOO_WEAK,
    gates.Rule(
        "collapses IS NULL", "ERROR", "confirmatory metrics are absent or unreadable"
    ),
    gates.CONFIRMED,
    gates.NOT_CONFIRMED,
)

_EXPERIMENTS = "filter(history, entry -> entry.decision != 'INFRASTRUCTURE_ERROR')"
_STEP_WINDOW = over(["workspace_id"], "step_no")


def _limit_cases(n_experiments: str, error_streak: str) -> str:
    return f"""WHEN {n_experiments} >= {MAX_EXPERIMENTS} THEN 'max_experiments'
               WHEN {error_streak} >= {MAX_ERROR_STREAK} THEN 'consecutive_errors'
               WHEN no_progress >= {MAX_WITHOUT_PROGRESS} THEN 'no_progress'"""


def _with_counters(steps: DataFrame) -> DataFrame:
    def last_step_expr(condition: str) -> str:
        return f"max(IF({condition}, step_no, 0)) {_STEP_WINDOW}"

    counters = with_derived_columns(
        steps,
        error_streak="step_no - " + last_step_expr("decision != 'ERROR'"),
        no_progress="step_no - int(decision = 'SAFETY_BLOCKED') - "
        + last_step_expr("decision = 'KEEP'"),
    )
    return with_derived_columns(
        counters,
        stop_reason=f"""CASE WHEN decision = 'SAFETY_BLOCKED' THEN 'leakage'
                             WHEN decision = 'KEEP' AND confirmed_f1 > {number(TARGET_F1)} THEN 'target'
                             {_limit_cases("step_no", "error_streak")} END""",
    )


def compute_next_steps(
    run_files: DataFrame,
    completed_steps: DataFrame | None,
    max_steps: int = MAX_EXPERIMENTS,
) -> DataFrame:
    """Evaluate up to ``max_steps`` pending runs per workspace, continuing from ``completed_steps`` until its loop stops.

    A loop never exceeds ``MAX_EXPERIMENTS`` steps, which bounds how many of a workspace's runs end up in one task.
    """
    pending_runs = run_files.where("run_id IS NOT NULL").select(*RUN_KEY).distinct()
    if completed_steps is not None:
        pending_runs = pending_runs.join(completed_steps, list(RUN_KEY), "left_anti")
    next_runs = with_derived_columns(
        pending_runs, place=f"row_number() {over(['workspace_id'], 'run_id')}"
    )
    next_runs = next_runs.where(f"place <= {min(max_steps, MAX_EXPERIMENTS)}")
    next_runs = next_runs.join(
        get_run_contents(run_files, "dev", "conf"), list(RUN_KEY), "left"
    )
    steps = apply_gates(next_runs, LOOP_GATE_RULES).selectExpr(
        *RUN_KEY,
        "decision",
        "reason",
        "conf.candidate_mean AS confirmed_f1",
        "int(NULL) AS step_no",
        "place",
    )
    if completed_steps is not None:
        steps = steps.unionByName(
            completed_steps.select(steps.drop("place").columns),
            allowMissingColumns=True,
        )
    steps = with_derived_columns(
        steps,
        step_no=f"coalesce(step_no, max(coalesce(step_no, 0)) {over(['workspace_id'])} + place)",
    )
    counters = with_derived_columns(
        _with_counters(steps),
        earlier_stops=f"count(stop_reason) {_STEP_WINDOW} - int(stop_reason IS NOT NULL)",
    )
    return counters.where("earlier_stops = 0 AND place IS NOT NULL").drop(
        "earlier_stops", "place"
    )


def loop_counters(steps: DataFrame) -> DataFrame:
    """Aggregate ``steps`` into each workspace's latest loop counters, stop reason and best run."""
    return steps.groupBy("workspace_id").agg(
        *to_aliased_columns(
            experiment_count="max(step_no)",
            **{
                name: f"max_by({name}, step_no)"
                for name in ("error_streak", "no_progress", "stop_reason")
            },
            best_run_id="max_by(run_id, IF(decision = 'KEEP', step_no, NULL))",
            best_f1="max(IF(decision = 'KEEP', confirmed_f1, NULL))",
        )
    )


def review_notices(steps: DataFrame) -> DataFrame:
    """Return the steps that need manual review, with the ``event`` that triggered it."""
    event_expr = f"""CASE WHEN decision = 'KEEP' THEN 'new_best'
                     WHEN decision = 'SAFETY_BLOCKED' THEN 'leakage_suspected'
                     WHEN error_streak >= {REVIEW_ERROR_STREAK} THEN 'consecutive_errors' END"""
    return steps.select(
        *RUN_KEY, "step_no", *to_aliased_columns(event=event_expr), "reason"
    ).where("event IS NOT NULL")


def loop_status(states: DataFrame) -> DataFrame:
    """Recompute each saved loop's counters from its history and determine whether it can resume."""
    counters = with_derived_columns(
        states,
        newest_first=f"reverse({_EXPERIMENTS})",
        experiment_count="size(newest_first)",
        are_errors="transform(newest_first, e -> e.decision = 'ERROR')",
        consecutive_errors="int(array_position(array_append(are_errors, false), false)) - 1",
        n_since_keep="int(array_position(array_append(newest_first.decision, 'KEEP'), 'KEEP')) - 1",
        no_progress="size(filter(slice(newest_first, 1, n_since_keep), e -> e.decision IN ('ERROR', 'REJECT')))",
        stop_check=f"""CASE WHEN stop_reason != '' THEN stop_reason
                            {_limit_cases("experiment_count", "consecutive_errors")}
                            WHEN experiment_count > 0 AND saved_at >= start_time + INTERVAL {MAX_HOURS} HOURS
                            THEN 'max_hours' END""",
    )
    return counters.selectExpr(
        *("workspace_id", "experiment_count", "consecutive_errors", "no_progress"),
        "get(newest_first, n_since_keep).run_id AS best_run_id",
        "size(queue) AS queue_length",
        "get(queue, 0).id AS queue_next",
        "stop_check",
        "stop_check IS NULL AND NOT needs_review AS may_resume",
    )


def get_latest_entries(states: DataFrame, n_entries: int) -> DataFrame:
    """Return the last ``n_entries`` of each history in compact form, with the loop's remaining experiment budget."""
    with_counts = with_derived_columns(
        states,
        n_older=f"greatest(size(history) - {n_entries}, 0)",
        open_slots=f"{MAX_EXPERIMENTS} - size({_EXPERIMENTS})",
    )
    entries = with_counts.selectExpr(
        "*",
        f"posexplode(slice(history, n_older + 1, {n_entries})) AS (position, entry)",
    )
    return entries.selectExpr(
        "workspace_id",
        "n_older + position + 1 AS entry_no",
        f"{run_slug('entry.run_id')} AS slug",
        "coalesce(entry.experiment_type, 'unknown') AS experiment_type",
        *(
            f"entry.{name}"
            for name in (
                "delta_dev",
                "delta_se_dev",
                "oof_corr_max",
                "runtime_s",
                "decision",
            )
        ),
        "coalesce(entry.reason, '') AS reason",
        "open_slots",
    )


def summarise_outcomes(states: DataFrame) -> DataFrame:
    """Aggregate run counts, score deltas and total runtime by experiment type and decision."""
    entries = states.selectExpr("workspace_id", "inline(history)").fillna(
        "unknown", ["experiment_type"]
    )
    return entries.groupBy("experiment_type", "decision").agg(
        *to_aliased_columns(
            n_runs="count(*)",
            n_workspaces="count(DISTINCT workspace_id)",
            share=f"count(*) / sum(count(*)) {over(['experiment_type'])}",
            mean_delta_dev="avg(delta_dev)",
            best_delta_conf="max(delta_conf)",
            total_runtime_s="sum(coalesce(runtime_s, 0))",
        )
    )


def explode_queues(states: DataFrame) -> DataFrame:
    """Explode the saved queues into one row per ``item``, with its 1-based ``queue_position``."""
    entries = states.selectExpr("workspace_id", "posexplode(queue) AS (position, item)")
    return entries.selectExpr("workspace_id", "position + 1 AS queue_position", "item")


def get_new_queue_entries(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return ``incoming`` entries whose id is not in ``existing``, positioned at the end of their workspace's queue."""
    existing_ids = existing.select("workspace_id", "item.id")
    new_entries = with_derived_columns(incoming, id="item.id").join(
        existing_ids, ["workspace_id", "id"], "left_anti"
    )
    position_expr = f"int(coalesce(`count`, 0) + row_number() {over(['workspace_id'], 'queue_position')})"
    with_queue_length = new_entries.join(
        existing.groupBy("workspace_id").count(), "workspace_id", "left"
    )
    return with_queue_length.select(
        "workspace_id", *to_aliased_columns(queue_position=position_expr), "item"
    )


def new_proposals(
    run_files: DataFrame, states: DataFrame, queued: DataFrame
) -> DataFrame:
    """Return each proposed ``item`` whose id is neither in ``queued`` nor in the history, with its ``queue_position``.

    Proposals are deduplicated by workspace and id, keeping the earliest. Run ids start with a timestamp, so
    partitioning by minute splits a large workspace's proposals into small ordered ranges.
    """
    proposals = get_run_contents(run_files, "planned").selectExpr(
        *RUN_KEY, "posexplode(planned.proposals) AS (item_no, item)"
    )
    deduplicated = (
        proposals.groupBy("workspace_id", *to_aliased_columns(id="item.id"))
        .agg(*to_aliased_columns(first="min(struct(run_id, item_no, item))"))
        .select("workspace_id", "id", "first.*")
    )
    past_runs = states.selectExpr("workspace_id", "explode(history.run_id) AS run_id")
    attempted_ids = past_runs.selectExpr("workspace_id", f"{run_slug('run_id')} AS id")
    new_items = deduplicated.join(
        queued.select("workspace_id", "item.id").union(attempted_ids),
        ["workspace_id", "id"],
        "left_anti",
    )
    new_items = reliable_checkpoint(
        with_derived_columns(
            new_items, run_minute=f"left(run_id, {len('yyyymmdd_hhmm')})"
        )
    )
    queue_lengths = queued.groupBy("workspace_id").agg(
        *to_aliased_columns(first_position="count(*)")
    )
    ranked = with_positions(
        new_items,
        ["workspace_id"],
        ["run_minute"],
        ["run_id", "item_no"],
        starts=queue_lengths,
    )
    return ranked.selectExpr(*RUN_KEY, "int(position + 1) AS queue_position", "item")

"""Jobs that process recorded experiments across workspaces."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foldwise.operators import history, runs
from foldwise.runtime import reliable_checkpoint
from foldwise.sources import run_files
from foldwise.sources.run_files import RUN_KEY
from foldwise.sources.store import JobOutput
from foldwise.sources.tables import DataDir, read_table

STEP_COLUMNS = (
    *RUN_KEY,
    "step_no",
    "decision",
    "error_streak",
    "no_progress",
    "stop_reason",
)


def run_gate_decisions(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Apply the leakage, development and confirmatory gates to the recorded fold deltas of every run."""
    return (
        runs.decisions(read_table(spark, data_dir, "run_files"))
        .where("is_evaluated")
        .drop("is_evaluated")
    )


def experiment_loop(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    max_steps: int = history.MAX_EXPERIMENTS,
    dry_run: bool = False,
) -> DataFrame:
    """Apply the gates to each workspace's runs in order, updating the counters until a stopping condition is met.

    Resumes from the ``history`` table in ``output_dir`` without reprocessing runs, and returns all steps
    so far. ``max_steps=1`` runs a single step. ``dry_run`` returns the result without writing anything.
    Also writes ``counters``, ``remaining_runs`` and ``review_notices``, all derived from the history.
    """
    files = read_table(spark, data_dir, "run_files")
    output = JobOutput(spark, output_dir, "experiment_loop")
    history_table = output.table("history")
    completed_steps = history_table.read() if history_table.exists() else None
    new_steps = history.compute_next_steps(files, completed_steps, max_steps)
    if dry_run:
        return (
            new_steps
            if completed_steps is None
            else completed_steps.unionByName(new_steps)
        ).select(*STEP_COLUMNS)

    steps = history_table.add(new_steps).read()
    output.publish(
        counters=history.loop_counters(steps),
        remaining_runs=files.select(*RUN_KEY)
        .dropna()
        .distinct()
        .join(steps, list(RUN_KEY), "left_anti"),
        review_notices=history.review_notices(steps),
    )
    return steps.select(*STEP_COLUMNS)


def controller_status(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Rebuild each experiment loop's counters from its saved history and report whether it can restart."""
    return history.loop_status(read_table(spark, data_dir, "controller_states"))


def recent_history(
    spark: SparkSession, data_dir: DataDir, n_entries: int = 10
) -> DataFrame:
    """Return a compact view of each workspace's latest experiments, for use in planning the next ones."""
    return history.get_latest_entries(
        read_table(spark, data_dir, "controller_states"), n_entries
    )


def experiment_outcomes(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Summarise outcomes (kept, rejected or failed) and duration by experiment type across all workspaces."""
    return history.summarise_outcomes(read_table(spark, data_dir, "controller_states"))


def fresh_proposals(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Enqueue and return each workspace's proposals that have not already been queued or run.

    The ``queues`` table has one row per entry and is seeded from the saved controller states. Later runs
    with the same ``output_dir`` first append any entries added to those states, then the new proposals,
    so merging the same proposals is idempotent.
    """
    states = read_table(spark, data_dir, "controller_states")
    queues_table = JobOutput(spark, output_dir, "fresh_proposals").table("queues")
    queued = unsaved = history.explode_queues(states)
    if queues_table.exists():
        existing = queues_table.read()
        unsaved = reliable_checkpoint(history.get_new_queue_entries(existing, queued))
        queued = existing.unionByName(unsaved)
    new_proposals = reliable_checkpoint(
        history.new_proposals(read_table(spark, data_dir, "run_files"), states, queued)
    )
    queues_table.add(unsaved.unionByName(new_proposals.drop("run_id")))
    return new_proposals.selectExpr(
        "workspace_id",
        "item.id AS proposal_id",
        "run_id AS source_run_id",
        "item.type AS experiment_type",
        "item.priority",
        "queue_position",
    )


def leaderboard_merge(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Merge newly evaluated runs into each workspace's existing leaderboard and flag its best confirmed run.

    The order of precedence is the evaluated run, then its entry in the Markdown file, then the stored entry.
    Changed entries are upserted into the ``leaderboard`` table, which is returned.
    """
    files = read_table(spark, data_dir, "run_files")
    table = JobOutput(spark, output_dir, "leaderboard_merge").table(
        "leaderboard", keys=RUN_KEY
    )
    existing = [table.read()] if table.exists() else []
    entries = runs.merge_leaderboards(
        *existing,
        run_files.parse_leaderboard_entries(files),
        runs.build_leaderboard_entries(files),
    )
    leaderboard = runs.with_best(reliable_checkpoint(entries))
    return table.add(
        leaderboard.subtract(existing[0]) if existing else leaderboard
    ).read()


def run_catalog(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Catalogue all run directories with their configuration, unreadable files and most similar base model."""
    return runs.build_catalogue(read_table(spark, data_dir, "run_files"))


def run_fold_deltas(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Flatten all runs' metric and fold score files into one row per evaluated fold. Writes ``unreadable_files``."""
    files = read_table(spark, data_dir, "run_files")
    unreadable = run_files.unreadable_files(
        run_files.filter_by_file_type(files, "dev", "conf")
    )
    JobOutput(spark, output_dir, "run_fold_deltas").publish(unreadable_files=unreadable)
    return runs.fold_deltas(files)


def tuned_params_long(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Flatten every workspace's nested tuned-parameter file into one long-format table. Writes ``unreadable_files``."""
    files = run_files.filter_by_file_type(
        read_table(spark, data_dir, "run_files"), "tuned"
    )
    JobOutput(spark, output_dir, "tuned_params_long").publish(
        unreadable_files=run_files.unreadable_files(files)
    )
    return run_files.parse_tuned_parameters(files)

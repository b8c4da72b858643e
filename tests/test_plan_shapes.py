"""Tests for the physical plan properties that determine whether a job scales."""

import re

import pytest

from foldwise.catalog import discover_jobs
from foldwise.operators import cards, history, runs
from foldwise.operators.bloom import apply_bloom_filter
from foldwise.operators.ordering import sketch
from foldwise.sources.tables import read_table
from tests.support import get_physical_plan


@pytest.fixture
def plan(spark, sample_dir):
    """Yield a function that plans a job as for large tables: no automatic broadcasts or input repartitioning."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("foldwise.sources.tables.SPLIT_BYTES", 0)
        yield lambda job, **options: get_physical_plan(
            discover_jobs()[job](spark, sample_dir, **options)
        )
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def get_shuffled_columns(plan: str) -> list[set[str]]:
    exchange_inputs = re.findall(
        r"^\(\d+\) Exchange\nInput \[\d+\]: \[(.*)\]", plan, re.MULTILINE
    )
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]


@pytest.mark.parametrize(
    "job",
    ["feature_set_rich", "scale_robust", "approx_rank_scores", "controller_status"],
)
def test_row_wise_results_are_not_shuffled(plan, job):
    assert get_shuffled_columns(plan(job)) == []


@pytest.mark.parametrize(
    "job, columns",
    [
        ("class_balance", "dataset_id:string,label:int"),
        ("repeated_folds", "row_id:bigint,label:int"),
        (
            "response_curve",
            "dataset_id:string,f00:double,f04:double,f08:double,f12:double,label:int",
        ),
    ],
)
def test_scans_prune_unused_columns(plan, job, columns):
    assert set(re.findall(r"ReadSchema: struct<(.*)>", plan(job))) == {columns}


def test_file_name_filter_is_pushed_down(plan):
    assert re.search(r"PushedFilters: .*In\(file_name", plan("run_gate_decisions"))


@pytest.mark.parametrize(
    "job", ["missing_label_test", "feature_histograms", "threshold_sweep"]
)
def test_summaries_shuffle_counts_instead_of_raw_values(plan, job):
    shuffles = get_shuffled_columns(plan(job))
    assert shuffles and not any(
        columns & {"value", "score", "f00", "xgb"} for columns in shuffles
    )


def test_fold_assignment_shuffles_rows_once_and_never_by_label_alone(plan):
    fold_plan = plan("honest_fold_f1")
    assert sum("row_id" in columns for columns in get_shuffled_columns(fold_plan)) == 1
    assert re.search(r"row_number\(\) windowspecdefinition\(digest_range", fold_plan)


def test_fold_assignment_excludes_digests_from_shuffle(plan):
    shuffles = get_shuffled_columns(plan("repeated_folds"))
    assert [columns for columns in shuffles if "row_id" in columns] == [
        {"row_id", "label", "repeat_no", "digest_range"}
    ]


@pytest.mark.parametrize(
    "step", [runs.with_best, history.new_proposals], ids=["leaderboard", "proposals"]
)
def test_detail_rows_are_never_partitioned_by_workspace_alone(
    spark, sample_dir, plan, step
):
    files_df, states_df = (
        read_table(spark, sample_dir, name)
        for name in ("run_files", "controller_states")
    )
    queued_df = history.explode_queues(states_df)
    args = (
        [runs.build_leaderboard_entries(files_df)]
        if step is runs.with_best
        else [files_df, states_df, queued_df]
    )
    pattern = r"Exchange\nInput \[\d+\]: (.*)\nArguments: hashpartitioning\(workspace_id#\d+L, \d+\)"
    workspace_shuffles = re.findall(pattern, get_physical_plan(step(*args)))
    assert workspace_shuffles and not re.search(
        "run_id|item", " ".join(workspace_shuffles)
    )


def test_sketch_keeps_one_task_per_split_and_merges_with_bounded_fan_in(spark):
    sketch_plan = get_physical_plan(
        sketch(spark.range(0, 1000, 1, 100), ["id"], [0.5], 100)
    )
    assert "Coalesce" not in sketch_plan and "SinglePartition" not in sketch_plan
    assert (
        re.findall(r"hashpartitioning\((\w+)#", sketch_plan) == ["_merger", "feature"]
        and "div 1024" in sketch_plan
    )


def test_bloom_filter_drops_non_matching_notes_before_shuffle(spark, plan, monkeypatch):
    monkeypatch.setattr("foldwise.operators.bloom.N_WORDS", 64)
    notes_df = spark.range(50_000).selectExpr("'deck' AS deck", "string(id) AS front")
    incoming_df = spark.range(-100, 100).selectExpr(
        "'deck' AS deck", "string(id) AS front"
    )
    assert (
        100 <= apply_bloom_filter(notes_df, incoming_df, cards.CARD_KEY).count() < 500
    )
    new_cards_df = cards.filter_new_cards(incoming_df, notes_df)
    assert sorted(int(row.front) for row in new_cards_df.collect()) == list(
        range(-100, 0)
    )
    assert re.search(
        r"Exchange.*\n.*HashAggregate.*\n.*Project.*\n.*BroadcastHashJoin",
        get_physical_plan(new_cards_df),
    )


def test_experiment_loop_reads_file_text_only_for_metric_files(plan):
    scans = re.findall(
        r"PushedFilters: (.*)\nReadSchema: (.*)", plan("experiment_loop", dry_run=True)
    )
    assert len(scans) == 2 and all(
        "In(file_name" in filters
        for filters, columns in scans
        if "file_text" in columns
    )


def test_per_workspace_run_limit_is_applied_before_shuffle(plan):
    assert re.search(
        r"row_number\(\), 20, Partial", plan("experiment_loop", dry_run=True)
    )

"""Streaming upserts into stored tables. Results do not depend on arrival order or micro-batch boundaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foldwise.functions.features import missing_stratum, row_mean
from foldwise.functions.sql import with_derived_columns
from foldwise.operators import cards, runs, scores, strategies, thresholds
from foldwise.runtime import (
    run_concurrently,
    reliable_checkpoint,
    collect_summary,
    create_literal_df,
)
from foldwise.sources import dataset_files, run_files
from foldwise.sources.dataset_files import FILE_KEY, HAS_DATASET_NAME
from foldwise.sources.schemas import BASE_MODELS
from foldwise.sources.store import TOMBSTONE_COLUMN, JobOutput
from foldwise.sources.tables import (
    DataDir,
    find_raw_files_dir,
    read_stream,
    read_table,
    read_text_files,
)
from foldwise.sources.text_files import WholeTextFiles
from foldwise.streaming.plumbing import StreamSpec, run_available_now


def stream_file_ingest(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Ingest dataset files as they are downloaded, and return the ``load_status`` of each dataset's selected file.

    Valid lines are upserted into ``dataset_rows``, where an original file supersedes its duplicate download
    regardless of arrival order. Rejected files and invalid lines go to ``quarantine``.
    """
    output = JobOutput(spark, output_dir, "stream_file_ingest")
    rows_table = output.table(
        "dataset_rows", keys=FILE_KEY, partition_by=["family", "split"]
    )
    status_table = output.table("load_status", keys=FILE_KEY)

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        if "file_text" in batch_df.columns:
            source = WholeTextFiles(reliable_checkpoint(batch_df))
        else:
            source = read_text_files(
                spark,
                data_dir,
                "download_files",
                collect_summary(batch_df)["file_path"].to_pylist(),
            )
        incoming_files = dataset_files.parse_file_metadata(source.files)
        all_lines = reliable_checkpoint(
            dataset_files.validate_lines(source, incoming_files)
        )
        loaded_files = status_table.read() if status_table.exists() else None
        files = reliable_checkpoint(
            dataset_files.drop_superseded_files(
                incoming_files.drop("file_text"), loaded_files
            )
        )
        lines = dataset_files.filter_lines_by_files(files, all_lines)
        # Tombstones delete a duplicate download's rows even when the original has no valid lines.
        tombstones = files.selectExpr(*FILE_KEY, f"true AS {TOMBSTONE_COLUMN}")
        rejected_df = dataset_files.quarantine(incoming_files, all_lines)
        run_concurrently(
            spark,
            lambda: rows_table.add(
                dataset_files.parse_valid_lines(lines).unionByName(tombstones, True),
                batch_id,
            ),
            lambda: status_table.add(dataset_files.load_status(files, lines), batch_id),
            lambda: output.table("quarantine").add(rejected_df, batch_id),
        )

    downloads = read_stream(spark, data_dir, "download_files", files_per_batch)
    # For raw files the stream carries only the paths, and each micro-batch reads the files by byte range.
    raw_files_dir = find_raw_files_dir(spark, data_dir, "download_files")
    run_available_now(
        output,
        files=StreamSpec(
            (
                downloads.select("file_path")
                if raw_files_dir
                else downloads.where(HAS_DATASET_NAME)
            ),
            ingest_batch,
        ),
    )
    return status_table.read()


def stream_exam_predictions(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Join the exam row and score streams and append exactly one prediction per row to ``predictions``.

    The ``threshold`` is fitted on cached scores in the first run only. ``unscored_rows`` lists rows with no score yet.
    """
    output = JobOutput(spark, output_dir, "stream_exam_predictions")
    threshold_table = output.table("threshold")
    predictions_table = output.table("predictions")
    if not threshold_table.exists():
        blended_scores = read_table(spark, data_dir, "base_oof").selectExpr(
            "y AS label", f"{row_mean(BASE_MODELS)} AS score"
        )
        threshold_table.replace(
            create_literal_df(
                spark, [(thresholds.fit_threshold(blended_scores),)], "threshold DOUBLE"
            )
        )

    exam_stream = read_stream(spark, data_dir, "exam_rows", files_per_batch).selectExpr(
        "row_id", f"{missing_stratum()} AS stratum"
    )
    blended_scores = scores.blend_exam_scores(
        read_stream(spark, data_dir, "exam_scores", files_per_batch), BASE_MODELS
    )
    predictions = strategies.predict(
        exam_stream.join(blended_scores, "row_id"),
        threshold_table.read().first().threshold,
    )
    run_available_now(
        output,
        predictions=StreamSpec(predictions, predictions_table.add, state_grows=True),
    )

    received_df = read_table(spark, data_dir, "exam_rows").select(
        "row_id", "received_at"
    )
    output.publish(
        unscored_rows=received_df.join(predictions_table.read(), "row_id", "left_anti")
    )
    return predictions_table.read()


def stream_run_decisions(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert gate decisions into ``leaderboard``, updating a run when its confirmation or a new file version arrives.

    A run is deleted if its development metrics become unreadable. Unreadable versions go to ``quarantine``.
    """
    metrics_stream = run_files.filter_by_file_type(
        read_stream(spark, data_dir, "run_files", files_per_batch), "dev", "conf"
    )
    metrics_stream = metrics_stream.where("run_id IS NOT NULL")
    output = JobOutput(spark, output_dir, "stream_run_decisions")
    leaderboard_table = output.table("leaderboard", keys=run_files.RUN_KEY)
    quarantine_table = output.table(
        "quarantine", keys=[*run_files.RUN_KEY, "file_name", "written_at"]
    )
    updates = with_derived_columns(
        runs.decisions(metrics_stream), **{TOMBSTONE_COLUMN: "NOT is_evaluated"}
    ).drop("is_evaluated")
    run_available_now(
        output,
        decisions=StreamSpec(
            updates, leaderboard_table.add, "update", state_grows=True
        ),
        unreadable=StreamSpec(
            metrics_stream.where(run_files.IS_UNREADABLE),
            lambda batch_df, batch_id: quarantine_table.add(
                batch_df.distinct(), batch_id
            ),
        ),
    )
    return leaderboard_table.read()


def stream_cards_upsert(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert incoming card pushes into their decks, deduplicating by front, and return the resulting ``notes``.

    A late-arriving earlier push supersedes cards with the same front from later pushes, but never a pre-existing
    note. Rejected pushes go to ``rejected_pushes``. The stream is stateless: each micro-batch is compared with the
    stored notes that pass a Bloom filter built from its cards.
    """
    output = JobOutput(spark, output_dir, "stream_cards_upsert")
    notes_table = output.table("notes", keys=cards.CARD_KEY)
    rejected_table = output.table("rejected_pushes", keys=["push_id"])
    if not notes_table.exists():
        notes_table.replace(
            cards.deduplicate_notes(read_table(spark, data_dir, "deck_notes"))
        )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        pushes = reliable_checkpoint(batch_df)
        earliest_cards = cards.filter_first_by_front(
            cards.deduplicate_cards(pushes), notes_table.read(with_replaced=True)
        )
        run_concurrently(
            spark,
            lambda: notes_table.add(earliest_cards, batch_id),
            lambda: rejected_table.add(
                cards.rejected_pushes(pushes).distinct(), batch_id
            ),
        )

    push_stream = read_stream(spark, data_dir, "card_pushes", files_per_batch)
    run_available_now(
        output, pushes=StreamSpec(cards.validate_pushes(push_stream), upsert_batch)
    )
    return notes_table.read().drop("pushed_at")

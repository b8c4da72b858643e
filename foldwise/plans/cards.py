"""Study card ingestion job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foldwise.operators import cards
from foldwise.runtime import run_concurrently, reliable_checkpoint
from foldwise.sources.store import JobOutput
from foldwise.sources.tables import DataDir, read_table


def cards_upsert(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate pushed study cards, insert them into their decks, and report what each push added and skipped.

    Writes ``deck_notes``, ``decks`` and ``rejected_pushes``. The first run seeds the notes from ``data_dir``;
    later runs with the same ``output_dir`` append only new notes, so replaying the same pushes is idempotent.
    """
    output = JobOutput(spark, output_dir, "cards_upsert")
    notes_table = output.table("deck_notes")
    decks_table = output.table("decks")
    is_first_run = not notes_table.exists()
    existing_notes = (
        read_table(spark, data_dir, "deck_notes")
        if is_first_run
        else notes_table.read()
    )
    pushes = reliable_checkpoint(
        cards.validate_pushes(read_table(spark, data_dir, "card_pushes", spread=True))
    )
    new_cards = reliable_checkpoint(
        cards.filter_new_cards(cards.deduplicate_cards(pushes), existing_notes)
    )

    def write_notes() -> None:
        new_notes = cards.cards_to_notes(new_cards, existing_notes)
        notes_table.add(
            existing_notes.unionByName(new_notes) if is_first_run else new_notes
        )

    def write_decks() -> None:
        decks = (
            pushes.where("reason IS NULL")
            .select("deck")
            .union(existing_notes.select("deck"))
            .distinct()
        )
        decks_table.add(
            decks.subtract(decks_table.read()) if decks_table.exists() else decks
        )

    rejected = cards.rejected_pushes(pushes).dropDuplicates(["push_id"])
    run_concurrently(
        spark,
        write_notes,
        write_decks,
        lambda: output.publish(rejected_pushes=rejected),
    )
    return cards.summarise_pushes(pushes, new_cards)

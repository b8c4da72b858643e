"""Validate and deduplicate flashcards pushed to decks. Cards are unique by exact match on deck and front."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.functions.parsing import whole_json
from foldwise.functions.sql import with_derived_columns, to_aliased_columns, text
from foldwise.operators.bloom import apply_bloom_filter

DEFAULT_DECK = "Default"
IMPORT_TAG = "imported"

CARD_KEY = ("deck", "front")

# Parse as VARIANT, because STRING would also accept a number or an object as the front or back.
CARDS_SCHEMA = "ARRAY<STRUCT<front VARIANT, back VARIANT>>"


def validate_pushes(pushes_df: DataFrame) -> DataFrame:
    """Fill in the default ``deck`` and add either the parsed ``cards`` or a ``reason`` for rejecting the entire push."""
    is_valid_card = " AND ".join(
        f"schema_of_variant(card.{side}) <=> 'STRING'" for side in ("front", "back")
    )
    return with_derived_columns(
        pushes_df.fillna(DEFAULT_DECK, ["deck"]),
        parsed=whole_json("cards_json", CARDS_SCHEMA),
        reason=f"""CASE WHEN parsed IS NULL THEN 'not a JSON array of objects'
                        WHEN NOT forall(parsed, card -> {is_valid_card}) THEN 'a card lacks a text front or back' END""",
        cards="IF(reason IS NULL, CAST(parsed AS ARRAY<STRUCT<front STRING, back STRING>>), NULL)",
    ).drop("parsed")


def rejected_pushes(validated_df: DataFrame) -> DataFrame:
    """Return rejected pushes with their input columns and the rejection reason."""
    return validated_df.where("reason IS NOT NULL").drop("cards")


def deduplicate_cards(validated_df: DataFrame) -> DataFrame:
    """Keep the earliest pushed card per deck and front. Partial aggregation combines duplicates before the shuffle."""
    # A non-outer explode would make Spark filter for non-empty arrays first, which parses the JSON a second time.
    cards_df = validated_df.selectExpr(
        "deck", "pushed_at", "push_id", "posexplode_outer(cards) AS (card_no, card)"
    )
    earliest_df = (
        cards_df.where("card_no IS NOT NULL")
        .groupBy("deck", *to_aliased_columns(front="card.front"))
        .agg(
            *to_aliased_columns(
                first="min(struct(pushed_at, push_id, card_no, card.back AS back))"
            )
        )
    )
    return earliest_df.select(
        *CARD_KEY, "first.back", "first.push_id", "first.pushed_at"
    )


def filter_new_cards(cards_df: DataFrame, notes_df: DataFrame) -> DataFrame:
    """Return cards whose front is not yet in their deck. A Bloom filter limits the shuffle to notes that may match."""
    return cards_df.join(
        apply_bloom_filter(notes_df.select(*CARD_KEY), cards_df, CARD_KEY).distinct(),
        list(CARD_KEY),
        "left_anti",
    )


def filter_first_by_front(cards_df: DataFrame, notes_df: DataFrame) -> DataFrame:
    """Return cards whose deck and front match neither a pre-existing note nor a note from an earlier push.

    Both inputs use the ``deduplicate_cards`` output schema. A card's own note never excludes it, so replays are idempotent.
    """
    candidate_notes_df = apply_bloom_filter(
        notes_df.select(*CARD_KEY, "pushed_at", "push_id"), cards_df, CARD_KEY
    )
    is_earlier = "note.push_id IS NULL OR (note.pushed_at, note.push_id) < (card.pushed_at, card.push_id)"
    join_condition = F.expr(
        f"note.deck = card.deck AND note.front = card.front AND ({is_earlier})"
    )
    return cards_df.alias("card").join(
        candidate_notes_df.alias("note"), join_condition, "left_anti"
    )


def deduplicate_notes(notes_df: DataFrame) -> DataFrame:
    """Keep the oldest note per deck and front, using the ``deduplicate_cards`` output schema."""
    aggregations = to_aliased_columns(
        back="min_by(back, note_id)",
        push_id="bigint(NULL)",
        pushed_at="CAST(NULL AS TIMESTAMP_NTZ)",
    )
    return notes_df.groupBy(*CARD_KEY).agg(*aggregations)


def cards_to_notes(cards_df: DataFrame, notes_df: DataFrame) -> DataFrame:
    """Convert cards to tagged notes, assigning IDs above the maximum in ``notes_df``."""
    next_id = notes_df.selectExpr("coalesce(max(note_id), 0) + 1").first()[0]
    return cards_df.selectExpr(
        f"{next_id}L + monotonically_increasing_id() AS note_id",
        *CARD_KEY,
        "back",
        f"array({text(IMPORT_TAG)}) AS tags",
    )


def summarise_pushes(validated_df: DataFrame, added_df: DataFrame) -> DataFrame:
    """Return each push's ``status`` and its ``added`` and ``skipped`` card counts."""
    pushes_df = validated_df.selectExpr(
        "push_id", "deck", "array_size(cards) AS n_cards"
    ).distinct()
    return pushes_df.join(
        added_df.groupBy("push_id").count(), "push_id", "left"
    ).selectExpr(
        "push_id",
        "deck",
        "IF(n_cards IS NULL, 'rejected', 'ok') AS status",
        "coalesce(`count`, 0) AS added",
        "coalesce(n_cards, 0) - coalesce(`count`, 0) AS skipped",
    )

-- The first pushed card of every deck and front that the decks lack.
WITH pushed AS (
    SELECT push_id, deck, pushed_at, generate_subscripts(cards, 1) AS card_no,
           unnest(cards) ->> 'front' AS front, unnest(cards) ->> 'back' AS back
    FROM checked_pushes
)
SELECT deck, front, back, push_id FROM pushed ANTI JOIN deck_notes USING (deck, front)
QUALIFY row_number() OVER (PARTITION BY deck, front ORDER BY pushed_at, push_id, card_no) = 1

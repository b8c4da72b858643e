SELECT * FROM added_cards
UNION ALL
SELECT deck, front, arg_min(back, note_id), NULL FROM deck_notes GROUP BY deck, front

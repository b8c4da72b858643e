SELECT push_id, deck, if(cards IS NULL, 'rejected', 'ok') AS status, coalesce(n, 0) AS added,
       coalesce(len(cards), 0) - added AS skipped
FROM checked_pushes LEFT JOIN (SELECT push_id, count(*) AS n FROM added_cards GROUP BY push_id) USING (push_id)

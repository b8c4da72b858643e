-- Every push once, with its cards if it is accepted.
WITH parsed AS (
    SELECT DISTINCT push_id, coalesce(deck, 'Default') AS deck, pushed_at,
           if(json_valid(cards_json), cards_json, 'null')::JSON AS document
    FROM card_pushes
),
listed AS (SELECT *, if(json_type(document) = 'ARRAY', json_extract(document, '$[*]'), NULL) AS items FROM parsed)
SELECT push_id, deck, pushed_at,
       if(len([c FOR c IN items IF json_type(c, '$.front') = 'VARCHAR'
           AND json_type(c, '$.back') = 'VARCHAR']) = len(items),
          items, NULL) AS cards
FROM listed

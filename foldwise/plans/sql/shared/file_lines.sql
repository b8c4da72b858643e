-- The lines below each valid header, cut into cells and checked.
WITH cut AS (
    SELECT * EXCLUDE (lines), generate_subscripts(lines, 1) - 2 AS row_no, string_split(unnest(lines), ',') AS cells
    FROM chosen_files WHERE header_ok
)
SELECT *, len(cells) = if(split = 'train', 17, 16) AND (split = 'exam' OR cells[17] IN ('0', '1'))
          AND list_bool_and([c IN ('', 'NaN') OR c SIMILAR TO '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?'
              FOR c IN cells[:16]])
          AS is_good
FROM cut WHERE row_no >= 0

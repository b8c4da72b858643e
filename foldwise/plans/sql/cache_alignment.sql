SELECT row_id, CASE WHEN label IS NULL THEN 'orphan' WHEN b.y IS NULL OR e.y IS NULL THEN 'uncached'
                    WHEN label != b.y OR label != e.y THEN 'label_mismatch' END AS problem,
       label, b.y AS base_y, e.y AS extra_y
FROM train_rows FULL JOIN base_oof b USING (row_id) FULL JOIN extra_oof e USING (row_id)
WHERE problem IS NOT NULL

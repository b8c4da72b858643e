-- The equal blend and the stratum of every cached training row.
SELECT row_id, stratum, y, (xgb + lgbm + cat + mlp + rf) / 5 AS score
FROM derived_inputs JOIN base_oof USING (row_id)
WHERE split = 'train'

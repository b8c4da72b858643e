-- The equal blend and the stratum of every scored exam row.
SELECT DISTINCT row_id, stratum, (xgb + lgbm + cat + mlp + rf) / 5 AS score
FROM derived_inputs JOIN exam_scores USING (row_id)
WHERE split = 'exam'

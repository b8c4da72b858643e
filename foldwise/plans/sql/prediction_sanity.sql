WITH scored AS (
    SELECT DISTINCT row_id, model, score FROM exam_scores UNPIVOT (score FOR model IN (xgb, lgbm, cat, mlp, rf))
),
segmented AS (
    SELECT model, threshold, (score >= threshold)::INT AS prediction,
           unnest(['all', 'f11_missing', 'f11_present', 'f15_missing', 'f15_present']) AS segment,
           unnest([true, f11 IS NULL, f11 IS NOT NULL, f15 IS NULL, f15 IS NOT NULL]) AS inside
    FROM scored JOIN split_rows USING (row_id) JOIN base_curves USING (model)
    WHERE split = 'exam' AND is_best
)
SELECT model, segment, threshold, count(*) FILTER (inside) AS n_rows,
       count(*) FILTER (inside AND prediction = 1) AS n_positive,
       avg(prediction) FILTER (inside) AS positive_rate, avg(prediction) > 0.05 AND avg(prediction) < 0.20 AS in_range
FROM segmented GROUP BY ALL

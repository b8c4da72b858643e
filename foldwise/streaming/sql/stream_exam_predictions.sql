WITH curve AS (
    SELECT threshold, count(*) FILTER (score >= threshold AND y = 1)
           / greatest(count(*) FILTER (score >= threshold) + sum(y), 1) AS half_f1
    FROM (SELECT y, (xgb + lgbm + cat + mlp + rf) / 5 AS score FROM base_oof), threshold_grid GROUP BY threshold
),
best AS (SELECT threshold FROM curve ORDER BY half_f1 DESC, half_f1 = 0 AND threshold = 0.5 DESC, threshold LIMIT 1)
SELECT *, (score >= threshold)::INT AS prediction FROM exam_blend, best

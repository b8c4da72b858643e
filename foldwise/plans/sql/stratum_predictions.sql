WITH curves AS (
    SELECT stratum, threshold, count(*) > 40 AND sum(y) > 4 AS is_large,
           2 * count(*) FILTER (score >= threshold AND y = 1)
           / greatest(count(*) FILTER (score >= threshold) + sum(y), 1) AS f1
    FROM train_blend, threshold_grid GROUP BY threshold, ROLLUP (stratum)
),
best AS (
    SELECT stratum, first(threshold ORDER BY f1 DESC, f1 = 0 AND threshold = 0.5 DESC, threshold) AS cut
    FROM curves WHERE is_large OR stratum IS NULL GROUP BY ALL
)
SELECT row_id, exam_blend.stratum, score, coalesce(own.cut, pooled.cut) AS threshold, own.cut IS NULL AS used_fallback,
       (score >= threshold)::INT AS prediction
FROM exam_blend LEFT JOIN best own USING (stratum) JOIN best pooled ON pooled.stratum IS NULL

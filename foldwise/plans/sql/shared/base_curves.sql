-- Every base model's confusion matrix at every threshold.
WITH counts AS (
    SELECT model, grid_no, threshold,
           count(*) FILTER (score >= threshold AND y = 1) AS tp, count(*) FILTER (score >= threshold AND y = 0) AS fp,
           count(*) FILTER (score < threshold AND y = 1) AS fn, count(*) FILTER (score < threshold AND y = 0) AS tn,
           tp / greatest(tp + fp, 1) AS pos_precision, tp / greatest(tp + fn, 1) AS pos_recall,
           2 * tp / greatest(2 * tp + fp + fn, 1) AS f1
    FROM base_scores, threshold_grid
    GROUP BY model, grid_no, threshold
)
SELECT *, row_number() OVER (PARTITION BY model ORDER BY f1 DESC, f1 = 0 AND threshold = 0.5 DESC,
    threshold) = 1 AS is_best
FROM counts

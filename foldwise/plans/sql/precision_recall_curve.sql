SELECT DISTINCT model, score AS threshold, count(*) FILTER (y = 1) OVER above AS tp,
       count(*) FILTER (y = 0) OVER above AS fp,
       tp / (tp + fp) AS pos_precision, tp / greatest(sum(y) OVER (PARTITION BY model), 1) AS pos_recall
FROM base_scores WINDOW above AS (PARTITION BY model ORDER BY score DESC)

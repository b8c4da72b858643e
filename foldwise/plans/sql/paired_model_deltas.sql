WITH folded AS (
    SELECT *, (row_number() OVER (
        PARTITION BY model, repeat_no, y ORDER BY md5('42:' || repeat_no || ':' || row_id)
    ) - 1) % 5 AS fold
    FROM cached_scores, range(10) AS repeats(repeat_no)
),
counts AS (
    SELECT model, repeat_no, fold, threshold, 2 * count(*) FILTER (score >= threshold AND y = 1) AS hits,
           count(*) FILTER (score >= threshold) + sum(y) AS claims
    FROM folded, threshold_grid GROUP BY ALL
),
curves AS (
    SELECT *, hits / greatest(claims, 1) AS own,
           (sum(hits) OVER folds - hits) / greatest(sum(claims) OVER folds - claims, 1) AS rest
    FROM counts WINDOW folds AS (PARTITION BY model, repeat_no, threshold)
),
honest AS (
    SELECT model, repeat_no, fold, first(own ORDER BY rest DESC, rest = 0 AND threshold = 0.5 DESC, threshold) AS f1
    FROM curves GROUP BY ALL
)
SELECT b.model AS baseline, c.model AS candidate, avg(b.f1) AS baseline_mean, stddev_pop(b.f1) AS baseline_std,
       avg(c.f1) AS candidate_mean, stddev_pop(c.f1) AS candidate_std,
       avg(c.f1 - b.f1) AS delta_mean, stddev_samp(c.f1 - b.f1) / sqrt(50) AS delta_se,
       count(*) FILTER (c.f1 - b.f1 < -0.04)::INT AS collapses, delta_mean > 2 * delta_se AS better
FROM honest b JOIN honest c USING (repeat_no, fold) WHERE b.model != c.model
GROUP BY b.model, c.model

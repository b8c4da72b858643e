WITH exam AS (
    SELECT feature, count(*) - count(value) AS exam_missing, 100 * exam_missing / count(*) AS exam_missing_pct
    FROM split_values WHERE split = 'exam' GROUP BY feature
)
SELECT feature, count(value) AS n_present, count(*) - n_present AS n_missing, 100 * n_missing / count(*) AS missing_pct,
       exam_missing, exam_missing_pct, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min_value,
       quantile_cont(value, 0.25) AS q1, median(value) AS median, quantile_cont(value, 0.75) AS q3,
       max(value) AS max_value,
       CASE WHEN n_present < 3 THEN NULL WHEN min_value = max_value THEN 0 ELSE skewness(value) END AS skewness,
       CASE WHEN n_present < 4 THEN NULL WHEN min_value = max_value THEN 0 ELSE kurtosis(value) END AS kurtosis,
       coalesce(abs(skewness) > 1, false) AS is_skewed, coalesce(kurtosis > 5, false) AS is_heavy_tailed,
       100 * avg(label) AS positive_pct, count(*) FILTER (label = 0) / nullif(sum(label), 0) AS imbalance
FROM split_values JOIN exam USING (feature)
WHERE split = 'train'
GROUP BY feature, exam_missing, exam_missing_pct

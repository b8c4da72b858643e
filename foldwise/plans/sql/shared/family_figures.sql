-- Counts, label rates and moments per dataset and feature.
SELECT dataset_id, feature,
       count(*) AS n_rows, count(*) FILTER (label = 1) AS n_positive,
       count(value) AS n_present, n_rows - n_present AS n_missing, 100 * n_missing / n_rows AS missing_pct,
       avg(label) FILTER (value IS NULL) AS rate_missing, avg(label) FILTER (value IS NOT NULL) AS rate_present,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean, stddev_samp(value) AS std,
       CASE WHEN n_present < 3 THEN NULL WHEN min_value = max_value THEN 0 ELSE skewness(value) END AS skewness,
       CASE WHEN n_present < 4 THEN NULL WHEN min_value = max_value THEN 0 ELSE kurtosis(value) END AS kurtosis
FROM family_values
GROUP BY dataset_id, feature

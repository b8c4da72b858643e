SELECT dataset_id, feature, avg(value) FILTER (label = 1) AS mean_positive,
       avg(value) FILTER (label = 0) AS mean_negative,
       mean_positive - mean_negative AS mean_diff,
       mean_diff / nullif(stddev_samp(value) FILTER (label = 0), 0) AS effect
FROM family_values GROUP BY dataset_id, feature
HAVING stddev_samp(value) FILTER (label = 1) < 5 AND abs(mean_diff) > 0.05

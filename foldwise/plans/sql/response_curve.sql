WITH binned AS (
    SELECT *, (20 * (rank() OVER (whole ORDER BY value) - 1) // count(*) OVER whole)::INT AS bin_no
    FROM family_values JOIN driving_features ON prefix = dataset_id[:2] AND driver = feature
    WHERE value IS NOT NULL WINDOW whole AS (PARTITION BY dataset_id)
)
SELECT dataset_id, bin_no, driver, count(*) AS n_rows, count(*) FILTER (label = 1) AS n_positive,
       avg(label) AS positive_rate,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value
FROM binned GROUP BY ALL

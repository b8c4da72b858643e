SELECT loaded_at::DATE AS load_date, dataset_id, feature, count(*) AS n_rows, count(*) - count(value) AS n_missing,
       avg(label) FILTER (value IS NULL) AS rate_missing, avg(label) FILTER (value IS NOT NULL) AS rate_present
FROM family_values GROUP BY ALL HAVING n_missing > 0

SELECT dataset_id, count(*) AS n_rows, count(*) FILTER (label = 1) AS n_positive, n_rows - n_positive AS n_negative,
       100 * n_positive / n_rows AS positive_pct, n_negative / nullif(n_positive, 0) AS imbalance
FROM family_rows GROUP BY dataset_id

-- The Kolmogorov-Smirnov distance of every dataset from the anchor and from the baseline.
WITH present AS (SELECT * FROM family_values WHERE value IS NOT NULL),
comparisons AS (SELECT DISTINCT dataset_id, unnest(['01111', '00000']) AS other FROM family_rows),
steps AS (
    SELECT c.dataset_id, c.other, feature,
           count(*) FILTER (v.dataset_id = c.dataset_id) OVER whole AS n,
           count(*) FILTER (v.dataset_id = c.other) OVER whole AS m,
           count(*) FILTER (v.dataset_id = c.dataset_id) OVER (whole ORDER BY value) AS n_reached,
           count(*) FILTER (v.dataset_id = c.other) OVER (whole ORDER BY value) AS m_reached
    FROM comparisons c JOIN present v ON v.dataset_id IN (c.dataset_id, c.other)
    WHERE c.dataset_id != c.other
    WINDOW whole AS (PARTITION BY c.dataset_id, c.other, feature)
)
SELECT dataset_id, other, feature, max(abs(n_reached / n - m_reached / m)) AS ks, sqrt((n + m) / (n * m)) AS ks_scale
FROM steps WHERE n > 0 AND m > 0
GROUP BY dataset_id, other, feature, n, m

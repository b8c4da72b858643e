WITH fenced AS (
    SELECT *, quantile_cont(value, [0.25, 0.75]) OVER (PARTITION BY dataset_id, feature) AS q FROM family_values
),
marked AS (
    SELECT *, q[1] - 1.5 * (q[2] - q[1]) AS lower_fence, q[2] + 1.5 * (q[2] - q[1]) AS upper_fence,
           value NOT BETWEEN lower_fence AND upper_fence AS outside
    FROM fenced
)
SELECT dataset_id, feature, lower_fence, upper_fence, count(*) FILTER (outside) AS n_outliers,
       100 * n_outliers / count(*) AS outlier_pct, coalesce(avg(label) FILTER (outside), 0) AS outlier_rate,
       avg(label) AS overall_rate, outlier_rate / nullif(overall_rate, 0) AS enrichment,
       count(*) FILTER (outside AND label = 1) * count(*) > 2 * n_outliers * sum(label) AS enriched
FROM marked GROUP BY dataset_id, feature, lower_fence, upper_fence

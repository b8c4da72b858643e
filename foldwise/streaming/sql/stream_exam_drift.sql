WITH expected AS (
    SELECT feature, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3,
           1 - count(value) / count(*) AS share
    FROM split_values WHERE split = 'train' GROUP BY feature
)
SELECT received_at::DATE AS received_date, feature, count(*) AS n_rows, count(*) - count(value) AS n_missing,
       count(*) FILTER (value NOT BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)) AS n_outliers,
       100 * (n_missing / n_rows - share) AS missing_delta_pp
FROM split_values JOIN exam_rows USING (row_id) JOIN expected USING (feature)
WHERE split = 'exam' GROUP BY received_date, feature, share

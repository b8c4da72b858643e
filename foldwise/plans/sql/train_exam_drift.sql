WITH steps AS (
    SELECT *, count(value) FILTER (split = 'train') OVER (whole ORDER BY value)
              / nullif(count(value) FILTER (split = 'train') OVER whole, 0)
              - count(value) FILTER (split = 'exam') OVER (whole ORDER BY value)
              / nullif(count(value) FILTER (split = 'exam') OVER whole, 0) AS gap
    FROM split_values WINDOW whole AS (PARTITION BY feature)
)
SELECT feature, count(value) FILTER (split = 'train') AS n_train, count(value) FILTER (split = 'exam') AS n_exam,
       max(abs(gap)) AS ks, coalesce(ks > 1.6276 * sqrt((n_train + n_exam) / (n_train * n_exam)), false) AS differs,
       avg(value) FILTER (split = 'exam') - avg(value) FILTER (split = 'train') AS mean_delta,
       stddev_samp(value) FILTER (split = 'exam') - stddev_samp(value) FILTER (split = 'train') AS std_delta,
       100 * (n_train / count(*) FILTER (split = 'train') - n_exam
           / count(*) FILTER (split = 'exam')) AS missing_delta_pp
FROM steps GROUP BY feature

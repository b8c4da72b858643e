SELECT model, avg(f1) AS f1_mean, stddev_pop(f1) AS f1_std, avg(optimistic_f1) - f1_mean AS optimism,
       row_number() OVER (ORDER BY f1_mean DESC, model) = 1 AS is_best
FROM base_fold_f1 GROUP BY model

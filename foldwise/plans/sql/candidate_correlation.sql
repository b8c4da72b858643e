WITH correlations AS (
    SELECT run_id, model, count(*) AS n, nullif(corr(scores[1], score), 'NaN'::DOUBLE) AS r
    FROM candidate_oof JOIN cached_scores USING (row_id) WHERE NOT isnan(scores[1]) GROUP BY ALL
),
wanted AS (SELECT DISTINCT run_id, unnest(['xgb', 'lgbm', 'cat', 'mlp', 'rf', 'tab']) AS model FROM candidate_oof)
SELECT run_id, model, coalesce(n, 0) AS n_rows, r, max(r) OVER (PARTITION BY run_id) AS corr_max,
       coalesce(corr_max < 0.80, false) AS diverse
FROM wanted LEFT JOIN correlations USING (run_id, model)

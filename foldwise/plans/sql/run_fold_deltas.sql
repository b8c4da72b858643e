WITH folds AS (
    SELECT workspace_id, run_id, phase, generate_subscripts(deltas, 1)::INT - 1 AS fold, unnest(deltas) AS delta
    FROM (SELECT *, unnest(['development', 'confirmatory']) AS phase, unnest([dev_deltas, conf_deltas]) AS deltas
          FROM run_figures)
),
scored AS (
    SELECT workspace_id, run_id, 'confirmatory' AS phase, TRY_CAST(split_part(line, ',', 1) AS INT) AS fold,
           TRY_CAST(split_part(line, ',', 2) AS DOUBLE) AS f1_baseline,
           TRY_CAST(split_part(line, ',', 3) AS DOUBLE) AS f1_candidate
    FROM latest_lines WHERE file_name = 'fold_scores.csv'
)
SELECT * FROM folds LEFT JOIN scored USING (workspace_id, run_id, phase, fold)

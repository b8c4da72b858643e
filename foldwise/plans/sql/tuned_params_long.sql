WITH models AS (
    SELECT workspace_id, tuned['oof_f1'] AS scores, unnest(map_keys(tuned)) AS model,
           unnest(map_values(tuned)) AS parameters
    FROM (SELECT *, TRY_CAST(document AS MAP(VARCHAR, MAP(VARCHAR, DOUBLE))) AS tuned FROM latest_files
          WHERE file_name = 'tuned_params.json')
)
SELECT workspace_id, model, unnest(map_keys(parameters)) AS param_name, unnest(map_values(parameters)) AS param_value,
       scores[model] AS oof_f1
FROM models WHERE model != 'oof_f1'

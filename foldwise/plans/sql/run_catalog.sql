WITH closest AS (
    SELECT workspace_id, run_id, split_part(line, ',', 1) AS closest_model,
           TRY_CAST(split_part(line, ',', 2) AS DOUBLE) AS closest_r
    FROM latest_lines WHERE file_name = 'oof_correlation.csv' AND closest_r IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY workspace_id, run_id ORDER BY closest_r DESC, line_no) = 1
)
SELECT workspace_id, run_id, try_strptime(run_id[:8], '%Y%m%d')::DATE AS run_date,
       regexp_replace(run_id, '^([^_]*_){1,2}', '') AS slug,
       count(*)::INT AS n_files, count(*) FILTER (n_versions > 1)::INT AS n_rewritten,
       count(*) FILTER (file_name LIKE '%.json' AND document IS NULL)::INT AS n_unreadable,
       max(document ->> 'experiment_type') FILTER (file_name = 'config.json') AS experiment_type,
       max(document ->> 'timeout_s') FILTER (file_name = 'config.json')::INT AS timeout_s,
       closest_model, closest_r
FROM latest_files LEFT JOIN closest USING (workspace_id, run_id) WHERE run_id IS NOT NULL
GROUP BY ALL

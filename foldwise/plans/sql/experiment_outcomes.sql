SELECT experiment_type, decision, count(*) AS n_runs, count(DISTINCT workspace_id) AS n_workspaces,
       count(*) / sum(count(*)) OVER (PARTITION BY experiment_type) AS share,
       avg(delta_dev) AS mean_delta_dev, max(delta_conf) AS best_delta_conf,
       coalesce(sum(runtime_s), 0) AS total_runtime_s
FROM (SELECT * REPLACE (coalesce(experiment_type, 'unknown') AS experiment_type) FROM history_entries)
GROUP BY experiment_type, decision

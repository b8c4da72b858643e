-- The gate figures and gate outcomes of every run.
WITH runs AS (
    SELECT workspace_id, run_id,
           any_value(document) FILTER (file_name = 'dev_metrics.json') AS dev,
           any_value(document) FILTER (file_name = 'conf_metrics.json') AS conf,
           any_value(document) FILTER (file_name = 'config.json') AS config
    FROM latest_files WHERE run_id IS NOT NULL
    GROUP BY workspace_id, run_id
),
deltas AS (
    SELECT *, (dev -> 'fold_deltas')::DOUBLE[] AS dev_deltas, (conf -> 'fold_deltas')::DOUBLE[] AS conf_deltas FROM runs
)
SELECT *,
       list_avg(dev_deltas) AS dev_delta, list_stddev_samp(dev_deltas) / sqrt(len(dev_deltas)) AS dev_se,
       list_avg(conf_deltas) AS conf_delta, list_stddev_samp(conf_deltas) / sqrt(len(conf_deltas)) AS conf_se,
       len([d FOR d IN conf_deltas IF d < -0.04])::INT AS collapses,
       (dev ->> 'candidate_mean')::DOUBLE > 0.76 OR dev_delta > 0.04 AS leaks,
       coalesce(dev_delta > 0 AND (dev_delta > dev_se OR (dev ->> 'oof_corr_max')::DOUBLE < 0.80), false) AS promising,
       coalesce(conf_delta > 2 * conf_se AND collapses <= 5, false) AS confirmed
FROM deltas

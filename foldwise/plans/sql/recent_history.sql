SELECT workspace_id, entry_no, slug, coalesce(experiment_type, 'unknown') AS experiment_type,
       delta_dev, delta_se_dev, oof_corr_max, runtime_s, decision, coalesce(reason, '') AS reason,
       20 - count(*) FILTER (decision != 'INFRASTRUCTURE_ERROR') OVER (PARTITION BY workspace_id)::INT AS open_slots
FROM history_entries
QUALIFY row_number() OVER (PARTITION BY workspace_id ORDER BY entry_no DESC) <= 10

WITH counted AS (
    SELECT *, coalesce(max(entry_no) FILTER (decision != 'ERROR') OVER own, 0) AS last_success,
           coalesce(max(entry_no) FILTER (decision = 'KEEP') OVER own, 0) AS last_keep
    FROM history_entries WHERE decision != 'INFRASTRUCTURE_ERROR' WINDOW own AS (PARTITION BY workspace_id)
)
SELECT workspace_id, count(entry_no)::INT AS experiment_count,
       count(*) FILTER (entry_no > last_success)::INT AS consecutive_errors,
       count(*) FILTER (entry_no > last_keep AND decision IN ('ERROR', 'REJECT'))::INT AS no_progress,
       max(run_id) FILTER (entry_no = last_keep) AS best_run_id,
       any_value(len(queue))::INT AS queue_length, any_value(queue[1].id) AS queue_next,
       CASE WHEN stop_reason != '' THEN stop_reason WHEN experiment_count >= 20 THEN 'max_experiments'
            WHEN consecutive_errors >= 5 THEN 'consecutive_errors' WHEN no_progress >= 8 THEN 'no_progress'
            WHEN experiment_count > 0 AND saved_at - start_time >= INTERVAL 6 HOURS THEN 'max_hours' END AS stop_check,
       stop_check IS NULL AND NOT needs_review AS may_resume
FROM controller_states LEFT JOIN counted USING (workspace_id)
GROUP BY workspace_id, stop_reason, saved_at, start_time, needs_review

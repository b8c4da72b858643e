WITH RECURSIVE decided AS (
    SELECT workspace_id, run_id, row_number() OVER (PARTITION BY workspace_id ORDER BY run_id)::INT AS step_no,
           CASE WHEN dev IS NULL THEN 'ERROR' WHEN leaks THEN 'SAFETY_BLOCKED' WHEN NOT promising THEN 'REJECT'
                WHEN conf IS NULL THEN 'ERROR' WHEN confirmed THEN 'KEEP' ELSE 'REJECT' END AS decision,
           (conf ->> 'candidate_mean')::DOUBLE AS confirmed_f1
    FROM run_figures
),
steps(workspace_id, run_id, step_no, decision, error_streak, no_progress, stop_reason) AS (
    SELECT DISTINCT workspace_id, '', 0, '', 0, 0, NULL::VARCHAR FROM decided
    UNION ALL
    SELECT d.workspace_id, d.run_id, d.step_no, d.decision,
           if(d.decision = 'ERROR', s.error_streak + 1, 0) AS errors,
           CASE d.decision WHEN 'KEEP' THEN 0
           WHEN 'SAFETY_BLOCKED' THEN s.no_progress ELSE s.no_progress + 1 END AS idle,
           CASE WHEN d.decision = 'SAFETY_BLOCKED' THEN 'leakage'
                WHEN d.decision = 'KEEP' AND confirmed_f1 > 0.70 THEN 'target'
                WHEN d.step_no = 20 THEN 'max_experiments' WHEN errors = 5 THEN 'consecutive_errors'
                WHEN idle = 8 THEN 'no_progress' END
    FROM steps s JOIN decided d ON d.workspace_id = s.workspace_id AND d.step_no = s.step_no + 1
    WHERE s.stop_reason IS NULL
)
SELECT * FROM steps WHERE step_no > 0

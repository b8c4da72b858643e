SELECT workspace_id, run_id, dev_delta, dev_se, conf_delta, conf_se, collapses,
       CASE WHEN leaks THEN 'SAFETY_BLOCKED' WHEN NOT promising THEN 'REJECT' WHEN conf IS NULL THEN 'FOLLOW-UP'
            WHEN confirmed THEN 'KEEP' ELSE 'REJECT' END AS decision
FROM run_figures WHERE dev IS NOT NULL

WITH earlier AS (
    SELECT workspace_id, line_no, [nullif(trim(c, ' '), '—') FOR c IN string_split(line, '|')] AS cells
    FROM latest_lines WHERE file_name = 'LEADERBOARD.md' AND line SIMILAR TO '\| \d.*'
),
entries AS (
    SELECT workspace_id, run_id, trim(left(config ->> 'hypothesis_short', 40), ' ') AS hypothesis, dev_delta, dev_se,
           conf_delta, conf_se,
           CASE WHEN confirmed THEN 'KEEP' WHEN conf IS NULL
           AND promising THEN 'FOLLOW-UP' ELSE 'REJECT' END AS decision,
           NULL AS line_no
    FROM run_figures WHERE dev IS NOT NULL
    UNION ALL
    SELECT workspace_id, cells[2], cells[3], cells[4]::DOUBLE, cells[5]::DOUBLE, cells[6]::DOUBLE, cells[7]::DOUBLE,
           cells[8], line_no
    FROM earlier
),
merged AS (
    SELECT * EXCLUDE (line_no) FROM entries
    QUALIFY row_number() OVER (PARTITION BY workspace_id, run_id ORDER BY line_no DESC NULLS FIRST) = 1
)
SELECT *, decision = 'KEEP' AND row_number() OVER (PARTITION BY workspace_id, decision ORDER BY conf_delta DESC,
    run_id) = 1 AS is_best
FROM merged

WITH proposed AS (
    SELECT workspace_id, run_id, generate_subscripts(items, 1) AS item_no, unnest(items) AS item,
           unnest(items) ->> 'id' AS id
    FROM (SELECT *, json_extract(document, '$.proposals[*]') AS items FROM latest_files)
    WHERE file_name = 'proposals.json' AND run_id IS NOT NULL
),
known AS (
    SELECT workspace_id, unnest(queue).id AS id FROM controller_states UNION SELECT workspace_id, slug
    FROM history_entries
),
fresh AS (
    SELECT * FROM proposed ANTI JOIN known USING (workspace_id, id)
    QUALIFY row_number() OVER (PARTITION BY workspace_id, id ORDER BY run_id, item_no) = 1
)
SELECT workspace_id, id AS proposal_id, run_id AS source_run_id, item ->> 'type' AS experiment_type,
       (item ->> 'priority')::INT AS priority,
       (coalesce(len(queue), 0) + row_number() OVER (PARTITION BY workspace_id ORDER BY run_id,
           item_no))::INT AS queue_position
FROM fresh LEFT JOIN controller_states USING (workspace_id)

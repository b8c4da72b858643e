-- One row per entry of every saved history.
SELECT *, regexp_replace(run_id, '^([^_]*_){1,2}', '') AS slug
FROM (SELECT workspace_id, generate_subscripts(history, 1)::INT AS entry_no, unnest(history, max_depth := 2)
      FROM controller_states)

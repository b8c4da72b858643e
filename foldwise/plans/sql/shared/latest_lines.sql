-- The lines of those versions.
SELECT workspace_id, run_id, file_name, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
FROM (SELECT *, regexp_split_to_array(content, '\r?\n') AS lines FROM latest_files)

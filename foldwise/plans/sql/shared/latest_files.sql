-- The latest version of every file in the experiment folders, parsed if it is valid JSON.
SELECT workspace_id, run_id, file_name, count(DISTINCT written_at) AS n_versions,
       arg_max(file_text, written_at) AS content, if(json_valid(content), content, NULL)::JSON AS document
FROM run_files
GROUP BY workspace_id, run_id, file_name

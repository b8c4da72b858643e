SELECT f.delivery, f.family, f.split, f.dataset_id, file_path, f.header_ok,
       count(*) FILTER (is_good) AS n_good, count(*) FILTER (NOT is_good) AS n_bad
FROM chosen_files f LEFT JOIN file_lines USING (file_path) GROUP BY ALL

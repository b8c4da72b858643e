SELECT dataset_id, row_no, label,
       ((row_number() OVER (PARTITION BY dataset_id, label ORDER BY md5('42:0:' || row_no)) - 1) % 5)::INT AS fold
FROM family_rows

-- Ten repeats of five stratified folds of the training rows.
SELECT row_id, repeat_no::INT AS repeat_no, label,
       ((row_number() OVER (
           PARTITION BY repeat_no, label ORDER BY md5('42:' || repeat_no || ':' || row_id)
       ) - 1) % 5)::INT AS fold
FROM train_rows, range(10) AS repeats(repeat_no)

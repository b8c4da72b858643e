-- Training and exam rows together, with NaN as null. DuckDB may optimise isnan away on Parquet columns.
SELECT split, row_id, label, if(isfinite(COLUMNS('^f\d\d$')), COLUMNS('^f\d\d$'), NULL) AS '\0'
FROM (SELECT 'train' AS split, * FROM train_rows UNION ALL BY NAME SELECT 'exam' AS split, * FROM exam_rows)

WITH typed AS (
    SELECT *, [TRY_CAST(nullif(c, 'NaN') AS DOUBLE) FOR c IN cells] AS v, v[17] AS label,
           v[driver[2:]::INT + 1] AS value
    FROM file_lines JOIN driving_features ON prefix = dataset_id[:2]
    WHERE is_good AND split = 'train'
)
SELECT family, driver, count(DISTINCT dataset_id) AS n_datasets, count(*) AS n_rows, avg(label) AS positive_rate,
       avg(17 - list_count(v)) / 16 AS missing_share,
       nullif(corr(value, label), 'NaN'::DOUBLE) AS r_value,
       nullif(corr(abs(value), label), 'NaN'::DOUBLE) AS r_magnitude
FROM typed GROUP BY family, driver

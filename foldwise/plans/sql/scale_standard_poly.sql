WITH expanded AS (
    SELECT split, row_id, label, unnest([feature, feature || '_sq']) AS name, unnest([filled, filled * filled]) AS x
    FROM split_filled
),
scales AS (SELECT name, avg(x) AS mean, stddev_pop(x) AS deviation FROM expanded WHERE split = 'train' GROUP BY name),
scaled AS (
    SELECT split, row_id, label, name, (x - mean) / if(deviation = 0, 1, deviation) AS z FROM expanded
    JOIN scales USING (name)
)
SELECT * FROM scaled PIVOT (max(z) FOR name IN (
    f00, f01, f02, f03, f04, f05, f06, f07, f08, f12,
    f00_sq, f01_sq, f02_sq, f03_sq, f04_sq, f05_sq, f06_sq, f07_sq, f08_sq, f12_sq
))

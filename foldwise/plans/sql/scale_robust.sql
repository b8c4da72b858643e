WITH spread AS (
    SELECT *, quantile_cont(filled, [0.25, 0.5, 0.75]) FILTER (split = 'train') OVER (PARTITION BY feature) AS q
    FROM split_filled
),
scaled AS (SELECT split, row_id, label, feature, (filled - q[2]) / if(q[3] = q[1], 1, q[3] - q[1]) AS x FROM spread)
SELECT * FROM scaled PIVOT (max(x) FOR feature IN (
    'f00', 'f01', 'f02', 'f03', 'f04', 'f05', 'f06', 'f07', 'f08', 'f09', 'f10', 'f11', 'f12', 'f13', 'f14', 'f15'
))

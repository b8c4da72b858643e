WITH compressed AS (
    SELECT dataset_id, row_no, label, feature, if(kurtosis > 5, sign(value) * ln(1 + abs(value)), value) AS x
    FROM family_values JOIN family_figures USING (dataset_id, feature)
),
filled AS (
    SELECT dataset_id, row_no, label,
           sum((x IS NULL)::INT << feature[2:]::INT) OVER (PARTITION BY dataset_id, row_no)::INT AS missing_mask,
           feature, coalesce(x, median(x) OVER (PARTITION BY dataset_id, feature)) AS prepared
    FROM compressed
)
SELECT * FROM filled PIVOT (max(prepared) FOR feature IN (
    'f00', 'f01', 'f02', 'f03', 'f04', 'f05', 'f06', 'f07', 'f08', 'f09', 'f10', 'f11', 'f12', 'f13', 'f14', 'f15'
))

WITH positions AS (FROM family_values WHERE feature = 'f12')
SELECT a.dataset_id AS dataset_a, b.dataset_id AS dataset_b, count(*) AS n_shared,
       avg((a.label = b.label)::INT) AS label_agreement,
       avg(a.label) * avg(b.label) + (1 - avg(a.label)) * (1 - avg(b.label)) AS chance_agreement,
       count(a.value + b.value) AS n_f12, nullif(corr(a.value, b.value), 'NaN'::DOUBLE) AS f12_r
FROM positions a JOIN positions b USING (row_no)
WHERE a.dataset_id < b.dataset_id GROUP BY ALL

SELECT dataset_id, a.feature AS feature_a, b.feature AS feature_b, count(a.value + b.value) AS n_pairs,
       nullif(corr(a.value, b.value), 'NaN'::DOUBLE) AS r
FROM family_values a JOIN family_values b USING (dataset_id, row_no)
WHERE a.feature < b.feature
GROUP BY ALL HAVING abs(r) > 0.3

WITH compared AS (
    SELECT dataset_id, feature, n_rows, n_positive, n_present, mean, std, skewness, kurtosis, min_value, max_value,
           ks, coalesce(ks > 1.6276 * ks_scale, false) AS differs
    FROM family_figures LEFT JOIN (FROM family_distances WHERE other = '01111') USING (dataset_id, feature)
)
SELECT *, count(*) FILTER (differs) OVER (PARTITION BY feature) AS n_differing FROM compared

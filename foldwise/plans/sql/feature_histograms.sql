WITH shapes AS (
    SELECT *, if(kurtosis > 5, 100, 60) AS n_bins, (max_value - min_value) / n_bins AS width
    FROM family_figures WHERE min_value < max_value
),
counts AS (
    SELECT dataset_id, feature, least(floor(((value - min_value) * n_bins) / (max_value - min_value)),
        n_bins - 1)::INT AS bin_no,
           count(*) AS n
    FROM family_values JOIN shapes USING (dataset_id, feature) WHERE value IS NOT NULL GROUP BY ALL
),
bins AS (
    SELECT *, min_value + (bin_no + 0.5) * width AS bin_center,
           exp(-pow((bin_center - mean) / std, 2) / 2) / (std * sqrt(2 * pi())) AS bell
    FROM (SELECT *, unnest(range(n_bins))::INT AS bin_no FROM shapes)
)
SELECT dataset_id, feature, bin_no, bin_center, coalesce(n, 0) AS n_values, n_values / (n_present * width) AS density,
       if(bell < 1e-300, 0, bell) AS normal_density
FROM bins LEFT JOIN counts USING (dataset_id, feature, bin_no)

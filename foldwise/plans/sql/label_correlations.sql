WITH ranked AS (
    SELECT *, if(value IS NULL, NULL, rank() OVER (PARTITION BY dataset_id, feature ORDER BY value)
                                      + (count(*) OVER (PARTITION BY dataset_id, feature, value) - 1) / 2) AS place
    FROM family_values
),
strengths AS (
    SELECT dataset_id, feature, count(value) AS n_present,
           abs(nullif(corr(value, label), 'NaN'::DOUBLE)) AS abs_pearson,
           abs(nullif(corr(place, label), 'NaN'::DOUBLE)) AS abs_spearman
    FROM ranked GROUP BY dataset_id, feature
)
SELECT *, row_number() OVER (PARTITION BY dataset_id ORDER BY round(abs_pearson, 9) DESC, feature)::INT AS pearson_rank,
       row_number() OVER (PARTITION BY dataset_id ORDER BY round(abs_spearman, 9) DESC, feature)::INT AS spearman_rank
FROM strengths

WITH strengths AS (
    SELECT stratum, feature, count(*) AS n_rows, avg(label) AS positive_rate,
           abs(nullif(corr(value, label), 'NaN'::DOUBLE)) AS abs_r
    FROM split_values JOIN derived_inputs USING (split, row_id, label) GROUP BY ALL
),
strongest AS (
    SELECT stratum, feature, abs_r, row_number() OVER (PARTITION BY stratum ORDER BY round(abs_r, 9) DESC,
        feature) AS place
    FROM strengths WHERE abs_r IS NOT NULL AND (stratum = 'none' OR stratum = 'both' AND n_rows > 50)
    QUALIFY place <= 8
)
SELECT stratum, coalesce(place, 0)::INT AS rank_no, n_rows, positive_rate, strongest.feature, strongest.abs_r
FROM strengths LEFT JOIN strongest USING (stratum) WHERE strengths.feature = 'f00'

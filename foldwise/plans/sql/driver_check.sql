WITH strengths AS (
    SELECT dataset_id, feature, abs(nullif(corr(value * value, label), 'NaN'::DOUBLE)) AS strength FROM family_values
    GROUP BY ALL
)
SELECT dataset_id, string_split(dataset_id, '')::INT[] AS bits, ('0b' || dataset_id)::INT AS id_number,
       driver AS expected_driver,
       first(feature ORDER BY round(strength, 9) DESC, feature) FILTER (strength IS NOT NULL) AS found_driver,
       max(strength) FILTER (feature = driver) AS expected_strength,
       first(strength ORDER BY round(strength, 9) DESC, feature) AS found_strength,
       found_driver IS NOT DISTINCT FROM driver AS agrees
FROM strengths JOIN driving_features ON prefix = dataset_id[:2]
GROUP BY dataset_id, driver

WITH coded AS (
    SELECT feature, 'd' || dataset_id AS cell,
           list_position(['CLEAN', 'SCALED', 'HEAVY_TAIL', 'MNAR'], feature_state) - 1 AS code
    FROM family_states
),
totals AS (
    SELECT feature, count(*) FILTER (code = 0)::INT AS n_clean, n_clean = count(*) AS always_clean,
           n_clean >= 4 AS mostly_clean
    FROM coded GROUP BY feature
)
SELECT * FROM coded PIVOT (max(code) FOR cell IN (
    d00000, d00001, d00010, d00011, d00100, d00101, d00110, d00111,
    d01000, d01001, d01010, d01011, d01100, d01101, d01110, d01111,
    d10000, d10001, d10010, d10011, d10100, d10101, d10110, d10111,
    d11000, d11001, d11010, d11011, d11100, d11101, d11110, d11111
)) JOIN totals USING (feature)

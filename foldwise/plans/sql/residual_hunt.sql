WITH forms AS (
    SELECT feature, label - xgb AS residual, filled AS raw, abs(filled) AS abs, filled * filled AS sq,
           sign(filled)::DOUBLE AS sign
    FROM split_filled JOIN base_oof USING (row_id) WHERE split = 'train'
),
strengths AS (
    SELECT feature, form, nullif(corr(x, residual), 'NaN'::DOUBLE) AS r
    FROM forms UNPIVOT (x FOR form IN (raw, abs, sq, sign)) GROUP BY ALL
)
SELECT *, row_number() OVER (ORDER BY round(abs(r), 9) DESC, feature DESC, form DESC)::INT AS rank_no
FROM strengths WHERE abs(r) > 0.03 QUALIFY rank_no <= 15

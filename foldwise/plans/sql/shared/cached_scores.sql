-- One row per model and row on which both caches agree.
SELECT * FROM (SELECT * FROM base_oof JOIN extra_oof USING (row_id, y))
UNPIVOT (score FOR model IN (xgb, lgbm, cat, mlp, rf, tab))

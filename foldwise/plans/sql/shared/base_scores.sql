-- One row per cached row and base model.
SELECT * FROM base_oof UNPIVOT (score FOR model IN (xgb, lgbm, cat, mlp, rf))

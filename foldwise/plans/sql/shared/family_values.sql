-- One row per dataset row and feature, with NaN as null.
SELECT dataset_id, row_no, label, loaded_at, feature, if(isfinite(value), value, NULL) AS value
FROM family_rows UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS('^f\d\d$')))

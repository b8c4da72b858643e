-- One row per training or exam row and feature.
SELECT * FROM split_rows UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS('^f\d\d$')))

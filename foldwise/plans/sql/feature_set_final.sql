SELECT split, row_id, label, m11, m15, both_miss,
       coalesce(COLUMNS('^f.*'), median(COLUMNS('^f.*')) FILTER (split = 'train') OVER ()) AS '\0'
FROM (
    SELECT split, row_id, label, m11, m15, both_miss, f12, f12_sq, f08, f10, f13, f14, f11_val, f15_slog, f09_slog,
           f11_abs
    FROM derived_inputs
)

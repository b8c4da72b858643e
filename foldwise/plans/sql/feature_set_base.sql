SELECT split, row_id, label, m11, m15, both_miss, f03, f04, f08, f10, f11_val, f12, f13, f14, f09_slog, f15_slog
FROM derived_inputs

SELECT split, row_id, label, m11, m15, both_miss, any_miss, miss_count, f00, f01, f02, f03, f04, f05, f06, f07, f08,
       f09_slog, f10, f11_val, f12, f13, f14, f15_slog, f12_sq, f12_abs, f12_x_miss
FROM derived_inputs

SELECT split, row_id, label, m11, m15, both_miss, any_miss, miss_count, f00, f01, f03, f04, f08, f10, f12, f13, f14,
       f11_val,
       f12_x_miss, f12_x_nomiss, f08_x_miss, f12_sq, f12_x_f08, f09_slog, f15_slog, f12_high, f12_vhigh
FROM derived_inputs

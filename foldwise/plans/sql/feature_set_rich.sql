SELECT split, row_id, label, stratum, m11, m15, both_miss, any_miss, miss_count,
       f12, f12_abs, f12_sq, f12_cube, f12_pos, f12_neg, f13, f13_abs, f13_sq, f13_sign, f10, f10_abs, f14,
       f08, f08_abs, f08_sq, f11_val, f11_abs, f11_sign, f15_slog, f15_sign, f15_abslog, f09_slog,
       f12_x_f13, f12_x_miss, f12abs_x_miss, f13_x_miss, f00, f01, f02, f03, f04, f05, f06, f07
FROM derived_inputs

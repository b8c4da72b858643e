-- Every engineered input of the training and exam rows.
SELECT *,
       (f11 IS NULL)::INT AS m11, (f15 IS NULL)::INT AS m15,
       m11 & m15 AS both_miss, m11 | m15 AS any_miss, m11 + m15 AS miss_count,
       ['none', 'one', 'both'][miss_count + 1] AS stratum,
       abs(f08) AS f08_abs, f08 * f08 AS f08_sq, f08 * any_miss AS f08_x_miss,
       sign(f09) * ln(1 + abs(f09)) AS f09_slog, abs(f10) AS f10_abs,
       f11 AS f11_val, abs(f11) AS f11_abs, sign(f11)::DOUBLE AS f11_sign,
       abs(f12) AS f12_abs, f12 * f12 AS f12_sq, f12 * f12 * f12 AS f12_cube,
       (abs(f12) + f12) / 2 AS f12_pos, (abs(f12) - f12) / 2 AS f12_neg,
       coalesce(f12 > 0.5, false)::INT AS f12_high, coalesce(f12 > 1, false)::INT AS f12_vhigh,
       f12 * any_miss AS f12_x_miss, f12 * (1 - any_miss) AS f12_x_nomiss, abs(f12) * any_miss AS f12abs_x_miss,
       f12 * f08 AS f12_x_f08, f12 * f13 AS f12_x_f13,
       abs(f13) AS f13_abs, f13 * f13 AS f13_sq, sign(f13)::DOUBLE AS f13_sign, f13 * any_miss AS f13_x_miss,
       sign(f15)::DOUBLE AS f15_sign, ln(1 + abs(f15)) AS f15_abslog, f15_sign * f15_abslog AS f15_slog
FROM split_rows

SELECT * FROM base_curves

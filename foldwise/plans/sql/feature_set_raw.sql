SELECT split, row_id, label, COLUMNS('^f\d\d$'), m11, m15, both_miss FROM derived_inputs

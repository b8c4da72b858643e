SELECT dataset_id, feature, n_rows, n_missing, mean, std, kurtosis, feature_state FROM family_states

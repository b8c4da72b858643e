SELECT dataset_id, feature, kurtosis, std, min_value, max_value FROM family_figures WHERE kurtosis > 5

SELECT dataset_id, feature, feature_state, missing_pct, kurtosis, std, min_value, max_value,
       coalesce(kurtosis > 5, false) AS is_heavy_tailed,
       if(feature_state = 'MNAR', rate_missing, NULL) AS rate_missing,
       if(feature_state = 'MNAR', rate_present, NULL) AS rate_present
FROM family_states

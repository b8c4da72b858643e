SELECT feature, count(*) FILTER (feature_state = 'CLEAN')::INT AS n_clean,
       n_clean = count(*) AS always_clean, n_clean >= 4 AS mostly_clean
FROM family_states GROUP BY feature HAVING always_clean OR mostly_clean

SELECT dataset_id, feature, 'missing' AS anomaly, n_missing::DOUBLE AS measure FROM family_figures WHERE n_missing > 10
UNION ALL SELECT dataset_id, feature, 'heavy_tail', kurtosis FROM family_figures WHERE kurtosis > 5
UNION ALL SELECT dataset_id, feature, 'skewed', skewness FROM family_figures WHERE abs(skewness) > 0.5
UNION ALL SELECT dataset_id, feature, 'shifted', mean FROM family_figures WHERE abs(mean) > 5
UNION ALL SELECT dataset_id, feature, 'high_variance', std FROM family_figures WHERE std > 10

-- The corruption state of every dataset and feature.
SELECT *, CASE WHEN missing_pct > 5 THEN 'MNAR' WHEN kurtosis > 5 THEN 'HEAVY_TAIL'
               WHEN std > 10 THEN 'SCALED' ELSE 'CLEAN' END AS feature_state
FROM family_figures

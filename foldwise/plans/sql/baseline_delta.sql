SELECT own.dataset_id, own.feature, ks, coalesce(ks > 1.9495 * ks_scale, false) AS shifted,
       if(shifted, own.mean - base.mean, NULL) AS mean_delta, if(shifted, own.std - base.std, NULL) AS std_delta,
       if(round(abs(own.missing_pct - base.missing_pct), 12) > 1, own.missing_pct - base.missing_pct,
           NULL) AS missing_delta_pp
FROM family_figures own
LEFT JOIN (FROM family_distances WHERE other = '00000') USING (dataset_id, feature)
JOIN family_figures base ON base.dataset_id = '00000' AND base.feature = own.feature
WHERE shifted OR missing_delta_pp IS NOT NULL

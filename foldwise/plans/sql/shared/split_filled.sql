-- Those values beside a copy whose gaps hold the training median.
SELECT *, coalesce(value, median(value) FILTER (split = 'train') OVER (PARTITION BY feature)) AS filled
FROM split_values

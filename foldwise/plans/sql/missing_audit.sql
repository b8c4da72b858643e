SELECT feature,
       count(*) FILTER (split = 'train' AND value IS NULL) AS train_missing,
       count(*) FILTER (split = 'exam' AND value IS NULL) AS exam_missing,
       avg((value IS NULL)::INT) FILTER (split = 'train') AS train_rate,
       avg((value IS NULL)::INT) FILTER (split = 'exam') AS exam_rate,
       avg(label) FILTER (value IS NULL) AS positive_when_missing,
       avg(label) FILTER (value IS NOT NULL) AS positive_when_present
FROM split_values GROUP BY feature HAVING count(value) < count(*)

SELECT row_id, model, score, ln(p / (1 - p)) AS logit,
       (rank() OVER (PARTITION BY model ORDER BY score) + (count(*) OVER (PARTITION BY model, score) - 1) / 2)
       / count(*) OVER (PARTITION BY model) AS rank_share
FROM (SELECT *, least(greatest(score, 0.000001), 0.999999) AS p FROM cached_scores)

-- Every base model's honest and optimistic F1 on each of the 50 folds.
WITH folded AS (
    SELECT *, (row_number() OVER (
        PARTITION BY model, repeat_no, y ORDER BY md5('42:' || repeat_no || ':' || row_id)
    ) - 1) % 5 AS fold
    FROM base_scores, range(10) AS repeats(repeat_no)
),
counts AS (
    SELECT model, repeat_no, fold, threshold, count(*) AS n_rows,
           2 * count(*) FILTER (score >= threshold AND y = 1) AS hits,
           count(*) FILTER (score >= threshold) + sum(y) AS claims
    FROM folded, threshold_grid GROUP BY ALL
),
curves AS (
    SELECT *, hits / greatest(claims, 1) AS own,
           (sum(hits) OVER folds - hits) / greatest(sum(claims) OVER folds - claims, 1) AS rest
    FROM counts WINDOW folds AS (PARTITION BY model, repeat_no, threshold)
)
SELECT model, repeat_no::INT AS repeat_no, fold::INT AS fold, n_rows,
       first(threshold ORDER BY rest DESC, rest = 0 AND threshold = 0.5 DESC, threshold) AS threshold,
       first(own ORDER BY rest DESC, rest = 0 AND threshold = 0.5 DESC, threshold) AS f1,
       first(threshold ORDER BY own DESC, own = 0 AND threshold = 0.5 DESC, threshold) AS optimistic_threshold,
       max(own) AS optimistic_f1
FROM curves GROUP BY ALL

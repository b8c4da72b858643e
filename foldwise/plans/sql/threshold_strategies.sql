WITH folded AS (
    SELECT *, (row_number() OVER (
        PARTITION BY repeat_no, y ORDER BY md5('42:' || repeat_no || ':' || row_id)
    ) - 1) % 5 AS own
    FROM train_blend, range(10) AS repeats(repeat_no)
),
sides AS (
    SELECT 5 * repeat_no + fold AS split_no, own = fold AS held_out, stratum, y, score
    FROM folded, range(5) AS folds(fold)
),
curves AS (
    SELECT split_no, stratum, threshold, count(*) > 40 AND sum(y) > 4 AS is_large,
           2 * count(*) FILTER (score >= threshold AND y = 1)
           / greatest(count(*) FILTER (score >= threshold) + sum(y), 1) AS f1
    FROM sides, threshold_grid WHERE NOT held_out GROUP BY split_no, threshold, ROLLUP (stratum)
),
best AS (
    SELECT split_no, stratum, first(threshold ORDER BY f1 DESC, f1 = 0 AND threshold = 0.5 DESC, threshold) AS threshold
    FROM curves WHERE is_large OR stratum IS NULL GROUP BY ALL
),
cuts AS (
    SELECT split_no, j, (len(sorted) - 1) * (200 - j) AS place, sorted[place // 200 + 1] AS below,
           below + (sorted[(place + 199) // 200 + 1] - below) * (place % 200 / 200) AS threshold
    FROM (SELECT split_no, list(score ORDER BY score) AS sorted FROM sides WHERE NOT held_out GROUP BY ALL),
        range(14, 32) AS shares(j)
),
best_cut AS (
    SELECT split_no, threshold FROM sides JOIN cuts USING (split_no) WHERE NOT held_out GROUP BY split_no, j, threshold
    QUALIFY row_number() OVER (
        PARTITION BY split_no
        ORDER BY count(*) FILTER (score >= threshold AND y = 1)
                 / (count(*) FILTER (score >= threshold) + sum(y)) DESC, j
    ) = 1
),
predicted AS (
    SELECT s.split_no, y, unnest(['global', 'stratum', 'prior']) AS strategy, unnest([1, 2, 3]) AS precedence,
           score >= unnest([pooled.threshold, coalesce(own.threshold, pooled.threshold),
               best_cut.threshold]) AS positive
    FROM sides s JOIN best_cut USING (split_no)
    JOIN best pooled ON pooled.split_no = s.split_no AND pooled.stratum IS NULL
    LEFT JOIN best own ON own.split_no = s.split_no AND own.stratum = s.stratum
    WHERE held_out
),
measured AS (
    SELECT strategy, precedence, split_no,
           2 * count(*) FILTER (positive AND y = 1) / greatest(count(*) FILTER (positive) + sum(y), 1) AS f1
    FROM predicted GROUP BY ALL
)
SELECT strategy, avg(f1 ORDER BY split_no) AS f1_mean, stddev_pop(f1) AS f1_std,
       row_number() OVER (ORDER BY f1_mean DESC, precedence) = 1 AS is_best
FROM measured GROUP BY strategy, precedence

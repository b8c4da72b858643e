WITH saved AS (
    SELECT model AS source_name, 0 AS column_no, row_id, score FROM base_scores
    UNION ALL SELECT 'tab', 0, row_id, tab FROM extra_oof
    UNION ALL SELECT run_id, generate_subscripts(scores, 1)::INT - 1, row_id, unnest(scores) FROM candidate_oof
)
SELECT source_name, column_no, count(*) AS n_rows, count(*) FILTER (isnan(score)) AS n_null,
       (SELECT count(*) FROM base_oof) - count(y) AS n_uncovered,
       min(score) FILTER (NOT isnan(score)) AS min_score, avg(score) FILTER (NOT isnan(score)) AS mean_score,
       max(score) FILTER (NOT isnan(score)) AS max_score
FROM saved LEFT JOIN base_oof USING (row_id) GROUP BY source_name, column_no

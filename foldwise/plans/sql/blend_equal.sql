SELECT row_id, y, avg(score) AS score FROM base_scores GROUP BY row_id, y

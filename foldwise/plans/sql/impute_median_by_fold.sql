WITH folded AS (
    SELECT row_id, fold, label, feature, value FROM split_values JOIN train_folds USING (row_id, label)
    WHERE repeat_no = 0
),
medians AS (
    SELECT own::INT AS fold, feature, median(value) AS fill FROM folded
    JOIN range(5) AS folds(own) ON own != folded.fold
    GROUP BY own, feature
),
filled AS (
    SELECT row_id, fold, label, feature, coalesce(value, fill) AS x FROM folded LEFT JOIN medians USING (fold, feature)
)
SELECT * FROM filled PIVOT (max(x) FOR feature IN (
    'f00', 'f01', 'f02', 'f03', 'f04', 'f05', 'f06', 'f07', 'f08', 'f09', 'f10', 'f11', 'f12', 'f13', 'f14', 'f15'
))

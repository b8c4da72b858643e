WITH filled AS (
    SELECT dataset_id, feature, label, coalesce(value, median(value) OVER (PARTITION BY dataset_id, feature)) AS x
    FROM family_values
),
binned AS (
    SELECT *, count(*) OVER whole AS n, 32 * (rank() OVER (whole ORDER BY x) - 1) // count(*) OVER whole AS bin
    FROM filled WHERE x IS NOT NULL WINDOW whole AS (PARTITION BY dataset_id, feature)
),
pointwise AS (
    SELECT *, ln(n * count(*) OVER (PARTITION BY dataset_id, feature, bin, label)
                 / (count(*) OVER (PARTITION BY dataset_id, feature, bin)
                    * count(*) OVER (PARTITION BY dataset_id, feature, label))) AS information
    FROM binned
),
scored AS (
    SELECT dataset_id, feature, count(DISTINCT bin)::INT AS n_bins, avg(information) AS mutual_info FROM pointwise
    GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY dataset_id ORDER BY round(mutual_info, 9) DESC, feature)::INT AS mi_rank,
       mi_rank <= 5 AS in_top_five
FROM scored

-- The thresholds from 0.02 to 0.945.
SELECT k::INT AS grid_no, k / 200 AS threshold FROM range(4, 190) AS steps(k)

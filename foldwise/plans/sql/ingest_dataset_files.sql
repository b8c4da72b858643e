SELECT delivery, family, split, dataset_id, row_no,
       v[1] AS f00, v[2] AS f01, v[3] AS f02, v[4] AS f03, v[5] AS f04, v[6] AS f05, v[7] AS f06, v[8] AS f07,
       v[9] AS f08, v[10] AS f09, v[11] AS f10, v[12] AS f11, v[13] AS f12, v[14] AS f13, v[15] AS f14, v[16] AS f15,
       v[17]::INT AS label
FROM (SELECT *, [TRY_CAST(nullif(c, 'NaN') AS DOUBLE) FOR c IN cells] AS v FROM file_lines WHERE is_good)

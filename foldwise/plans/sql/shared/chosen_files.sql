-- The file that counts for each dataset, with its non-empty lines.
WITH named AS (
    SELECT file_path, list_filter(string_split(replace(file_text, e'\r\n', e'\n'), e'\n'), lambda l: l != '') AS lines,
           unnest(regexp_extract(file_path, '^([^/]+)/(rough|plain)_(data|exam)_([01]{5})( \(1\))?\.csv$',
                                 ['delivery', 'family', 'kind', 'dataset_id']))
    FROM download_files
)
SELECT delivery, family, if(kind = 'data', 'train', 'exam') AS split, dataset_id, file_path, lines,
       lines[1] IS NOT DISTINCT FROM
           array_to_string([printf(if(family = 'rough', 'f%02d', 'feat_%02d'), i) FOR i IN range(16)], ',')
           || CASE WHEN kind = 'exam' THEN '' WHEN family = 'rough' THEN ',label' ELSE ',target' END AS header_ok
FROM named WHERE family != ''
QUALIFY row_number() OVER (PARTITION BY delivery, family, kind, dataset_id ORDER BY length(file_path)) = 1

-- Board number from the file name, harvest date from the folder.
SELECT path, file, TRY_CAST(split_part(file, ' - ', 1) AS DECIMAL(6,1)) AS board_number, TRY_CAST(NULLIF(regexp_extract(path, 'submissions/(\d{4}-\d{2}-\d{2})/', 1), '') AS DATE) AS date_harvest FROM manifest

-- Each board's most recently modified workbook per folder, ties included.
SELECT folder, board_no AS board_number, path, file, mtime FROM (SELECT *, TRY_CAST(NULLIF(regexp_extract(path, 'submissions/(\d{4}-\d{2}-\d{2})/', 1), '') AS DATE) AS folder, TRY_CAST(split_part(file, ' - ', 1) AS DECIMAL(6,1)) AS board_no FROM manifest WHERE NOT starts_with(file, '~$') AND ends_with(lower(file), '.xlsx') AND NOT contains(lower(file), 'combined')) l
WHERE board_no IS NOT NULL
QUALIFY mtime = max(mtime) OVER (PARTITION BY folder, board_no)

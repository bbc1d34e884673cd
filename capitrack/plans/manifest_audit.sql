-- File names in exactly one of the latest two harvest folders.
WITH l AS (SELECT *, TRY_CAST(NULLIF(regexp_extract(path, 'submissions/(\d{4}-\d{2}-\d{2})/', 1), '') AS DATE) AS folder, TRY_CAST(split_part(file, ' - ', 1) AS DECIMAL(6,1)) AS board_no FROM manifest WHERE NOT starts_with(file, '~$') AND ends_with(lower(file), '.xlsx') AND NOT contains(lower(file), 'combined')),
cur AS (SELECT DISTINCT file FROM l WHERE folder = (SELECT max(TRY_CAST(NULLIF(regexp_extract(path, 'submissions/(\d{4}-\d{2}-\d{2})/', 1), '') AS DATE)) FROM manifest)),
prev AS (SELECT DISTINCT file FROM l WHERE folder = (SELECT max(TRY_CAST(NULLIF(regexp_extract(path, 'submissions/(\d{4}-\d{2}-\d{2})/', 1), '') AS DATE)) FROM manifest WHERE TRY_CAST(NULLIF(regexp_extract(path, 'submissions/(\d{4}-\d{2}-\d{2})/', 1), '') AS DATE) < (SELECT max(TRY_CAST(NULLIF(regexp_extract(path, 'submissions/(\d{4}-\d{2}-\d{2})/', 1), '') AS DATE)) FROM manifest)))
SELECT file, 'added' AS change, true AS alert FROM cur WHERE file NOT IN (SELECT file FROM prev)
UNION ALL
SELECT file, 'removed', true FROM prev WHERE file NOT IN (SELECT file FROM cur)

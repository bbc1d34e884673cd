-- Files new or modified against the same name in the latest earlier folder.
WITH l AS (SELECT *, TRY_CAST(NULLIF(regexp_extract(path, 'submissions/(\d{4}-\d{2}-\d{2})/', 1), '') AS DATE) AS folder, TRY_CAST(split_part(file, ' - ', 1) AS DECIMAL(6,1)) AS board_no FROM manifest WHERE NOT starts_with(file, '~$') AND ends_with(lower(file), '.xlsx') AND NOT contains(lower(file), 'combined')),
p AS (
  SELECT a.path, a.file, a.folder, a.length, a.mtime,
    (SELECT max(b.folder) FROM l b WHERE b.file = a.file AND b.folder < a.folder) AS prev_folder
  FROM l a
), prevrow AS (
  SELECT file, folder, length AS plen, mtime AS pmtime FROM l
  QUALIFY row_number() OVER (PARTITION BY file, folder ORDER BY path DESC) = 1
)
SELECT p.path, p.file, p.folder,
  CASE WHEN p.prev_folder IS NULL THEN 'new' ELSE 'modified' END AS status
FROM p LEFT JOIN prevrow q ON q.file = p.file AND q.folder = p.prev_folder
WHERE p.prev_folder IS NULL OR p.length IS DISTINCT FROM q.plen OR p.mtime IS DISTINCT FROM q.pmtime

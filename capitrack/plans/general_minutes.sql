-- Board minutes per dated workbook, keyed <board>-<date>; the greatest path wins.
WITH g AS (
  SELECT path, TRY_CAST(trim(split_part(board_number_name, '-', 1)) AS DECIMAL(6,1)) AS board_number,
    (CASE WHEN regexp_matches(regexp_replace(date_meeting, '^\s+|\s+$', '', 'g'), '^\d{4}-\d{2}-\d{2}$') THEN TRY_CAST(try_strptime(regexp_replace(date_meeting, '^\s+|\s+$', '', 'g'), '%Y-%m-%d') AS DATE) WHEN regexp_matches(regexp_replace(date_meeting, '^\s+|\s+$', '', 'g'), '^[+-]?(\d+(\.\d*)?|\.\d+)$') THEN (CASE WHEN floor(TRY_CAST(regexp_replace(date_meeting, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -693593 AND 2958465 THEN DATE '1899-12-30' + CAST(floor(TRY_CAST(regexp_replace(date_meeting, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END) WHEN regexp_matches(regexp_replace(date_meeting, '^\s+|\s+$', '', 'g'), '^([A-Za-z]+)\.?\s+(\d{1,2})\s+(\d{4})$') AND (CASE lower(regexp_extract(regexp_replace(date_meeting, '^\s+|\s+$', '', 'g'), '^([A-Za-z]+)\.?\s+(\d{1,2})\s+(\d{4})$', 1)) WHEN 'january' THEN 1 WHEN 'february' THEN 2 WHEN 'march' THEN 3 WHEN 'april' THEN 4 WHEN 'may' THEN 5 WHEN 'june' THEN 6 WHEN 'july' THEN 7 WHEN 'august' THEN 8 WHEN 'september' THEN 9 WHEN 'october' THEN 10 WHEN 'november' THEN 11 WHEN 'december' THEN 12 WHEN 'jan' THEN 1 WHEN 'feb' THEN 2 WHEN 'mar' THEN 3 WHEN 'apr' THEN 4 WHEN 'jun' THEN 6 WHEN 'jul' THEN 7 WHEN 'aug' THEN 8 WHEN 'sep' THEN 9 WHEN 'oct' THEN 10 WHEN 'nov' THEN 11 WHEN 'dec' THEN 12 END) IS NOT NULL THEN TRY_CAST(try_strptime(regexp_extract(regexp_replace(date_meeting, '^\s+|\s+$', '', 'g'), '^([A-Za-z]+)\.?\s+(\d{1,2})\s+(\d{4})$', 3) || '-' || lpad(CAST(CASE lower(regexp_extract(regexp_replace(date_meeting, '^\s+|\s+$', '', 'g'), '^([A-Za-z]+)\.?\s+(\d{1,2})\s+(\d{4})$', 1)) WHEN 'january' THEN 1 WHEN 'february' THEN 2 WHEN 'march' THEN 3 WHEN 'april' THEN 4 WHEN 'may' THEN 5 WHEN 'june' THEN 6 WHEN 'july' THEN 7 WHEN 'august' THEN 8 WHEN 'september' THEN 9 WHEN 'october' THEN 10 WHEN 'november' THEN 11 WHEN 'december' THEN 12 WHEN 'jan' THEN 1 WHEN 'feb' THEN 2 WHEN 'mar' THEN 3 WHEN 'apr' THEN 4 WHEN 'jun' THEN 6 WHEN 'jul' THEN 7 WHEN 'aug' THEN 8 WHEN 'sep' THEN 9 WHEN 'oct' THEN 10 WHEN 'nov' THEN 11 WHEN 'dec' THEN 12 END AS VARCHAR), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(date_meeting, '^\s+|\s+$', '', 'g'), '^([A-Za-z]+)\.?\s+(\d{1,2})\s+(\d{4})$', 2), 2, '0'), '%Y-%m-%d') AS DATE) END) AS date_meeting,
    CASE WHEN meeting_minutes_general_current = '[PLEASE COMPLETE]' THEN '' ELSE meeting_minutes_general_current END
      AS meeting_minutes_general
  FROM form_headers
), k AS (
  SELECT *, regexp_replace(CAST(board_number AS VARCHAR), '\.0$', '') || '-' || strftime(date_meeting, '%Y-%m-%d') AS key
  FROM g WHERE date_meeting IS NOT NULL
)
SELECT key, board_number, date_meeting, meeting_minutes_general FROM k
QUALIFY row_number() OVER (PARTITION BY key ORDER BY path DESC) = 1

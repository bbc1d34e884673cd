-- Rows of opened-and-saved workbooks, dated by the form or the board's latest meeting.
WITH j AS (
  SELECT coalesce(r.path, b.path) AS path, coalesce(r.project_id, b.project_id) AS project_id,
    coalesce(r.seq, b.seq) AS row_seq, r.path IS NOT NULL AS has_r, b.path IS NOT NULL AS has_b,
    r.record_status, r.construction_status, r.meeting_minutes, r.date_construction, r.date_opening,
    b.location_city, b.location_postal_code
  FROM (SELECT * FROM form_rows WHERE project_id IS NOT NULL AND length(project_id) <> 1) r
  FULL OUTER JOIN (SELECT * FROM form_basic WHERE project_id IS NOT NULL AND length(project_id) <> 1) b
    ON r.path = b.path AND r.project_id = b.project_id
), g AS (
  SELECT j.path, j.project_id, j.row_seq,
    TRY_CAST(split_part(regexp_extract(j.path, '[^/]*$'), ' - ', 1) AS DECIMAL(6,1)) AS board_number,
    (CASE WHEN regexp_matches(regexp_replace(h.date_meeting, '^\s+|\s+$', '', 'g'), '^\d{4}-\d{2}-\d{2}$') THEN TRY_CAST(try_strptime(regexp_replace(h.date_meeting, '^\s+|\s+$', '', 'g'), '%Y-%m-%d') AS DATE) WHEN regexp_matches(regexp_replace(h.date_meeting, '^\s+|\s+$', '', 'g'), '^[+-]?(\d+(\.\d*)?|\.\d+)$') THEN (CASE WHEN floor(TRY_CAST(regexp_replace(h.date_meeting, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -693593 AND 2958465 THEN DATE '1899-12-30' + CAST(floor(TRY_CAST(regexp_replace(h.date_meeting, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END) WHEN regexp_matches(regexp_replace(h.date_meeting, '^\s+|\s+$', '', 'g'), '^([A-Za-z]+)\.?\s+(\d{1,2})\s+(\d{4})$') AND (CASE lower(regexp_extract(regexp_replace(h.date_meeting, '^\s+|\s+$', '', 'g'), '^([A-Za-z]+)\.?\s+(\d{1,2})\s+(\d{4})$', 1)) WHEN 'january' THEN 1 WHEN 'february' THEN 2 WHEN 'march' THEN 3 WHEN 'april' THEN 4 WHEN 'may' THEN 5 WHEN 'june' THEN 6 WHEN 'july' THEN 7 WHEN 'august' THEN 8 WHEN 'september' THEN 9 WHEN 'october' THEN 10 WHEN 'november' THEN 11 WHEN 'december' THEN 12 WHEN 'jan' THEN 1 WHEN 'feb' THEN 2 WHEN 'mar' THEN 3 WHEN 'apr' THEN 4 WHEN 'jun' THEN 6 WHEN 'jul' THEN 7 WHEN 'aug' THEN 8 WHEN 'sep' THEN 9 WHEN 'oct' THEN 10 WHEN 'nov' THEN 11 WHEN 'dec' THEN 12 END) IS NOT NULL THEN TRY_CAST(try_strptime(regexp_extract(regexp_replace(h.date_meeting, '^\s+|\s+$', '', 'g'), '^([A-Za-z]+)\.?\s+(\d{1,2})\s+(\d{4})$', 3) || '-' || lpad(CAST(CASE lower(regexp_extract(regexp_replace(h.date_meeting, '^\s+|\s+$', '', 'g'), '^([A-Za-z]+)\.?\s+(\d{1,2})\s+(\d{4})$', 1)) WHEN 'january' THEN 1 WHEN 'february' THEN 2 WHEN 'march' THEN 3 WHEN 'april' THEN 4 WHEN 'may' THEN 5 WHEN 'june' THEN 6 WHEN 'july' THEN 7 WHEN 'august' THEN 8 WHEN 'september' THEN 9 WHEN 'october' THEN 10 WHEN 'november' THEN 11 WHEN 'december' THEN 12 WHEN 'jan' THEN 1 WHEN 'feb' THEN 2 WHEN 'mar' THEN 3 WHEN 'apr' THEN 4 WHEN 'jun' THEN 6 WHEN 'jul' THEN 7 WHEN 'aug' THEN 8 WHEN 'sep' THEN 9 WHEN 'oct' THEN 10 WHEN 'nov' THEN 11 WHEN 'dec' THEN 12 END AS VARCHAR), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(h.date_meeting, '^\s+|\s+$', '', 'g'), '^([A-Za-z]+)\.?\s+(\d{1,2})\s+(\d{4})$', 2), 2, '0'), '%Y-%m-%d') AS DATE) END) AS form_date, TRY_CAST(NULLIF(regexp_extract(j.path, 'submissions/(\d{4}-\d{2}-\d{2})/', 1), '') AS DATE) AS date_harvest
  FROM j JOIN form_headers h ON h.path = j.path WHERE h.error_count IS NOT NULL
),
latest AS (SELECT board_number, max(date_meeting) AS m FROM history GROUP BY board_number)
SELECT g.path, g.project_id, g.row_seq, g.board_number, coalesce(g.form_date, latest.m) AS date_meeting,
  g.date_harvest, CASE WHEN g.form_date IS NOT NULL THEN 'form' ELSE 'board_fallback' END AS dated_by
FROM g LEFT JOIN latest ON latest.board_number = g.board_number
WHERE coalesce(g.form_date, latest.m) IS NOT NULL

-- Gated upload rows of every workbook folded into stored history as of 2026-04-01.
WITH 
j AS (
  SELECT coalesce(r.path, b.path) AS path, coalesce(r.project_id, b.project_id) AS project_id,
    coalesce(r.seq, b.seq) AS row_seq, r.record_status, r.construction_status, r.site_status, r.design_status,
    r.meeting_minutes, r.cost_basis, r.pretender_package_type, r.posttender_package_type, r.date_site_purchase,
    r.date_construction, r.date_substantial_completion, r.date_opening, r.date_completion, r.square_footage_new,
    r.square_footage_reno, r.cost_total
  FROM (SELECT * FROM form_rows WHERE project_id IS NOT NULL AND length(project_id) <> 1) r
  FULL OUTER JOIN (SELECT * FROM form_basic WHERE project_id IS NOT NULL AND length(project_id) <> 1) b
    ON r.path = b.path AND r.project_id = b.project_id
), g AS (
  SELECT j.*, TRY_CAST(split_part(regexp_extract(j.path, '[^/]*$'), ' - ', 1) AS DECIMAL(6,1)) AS board_number,
    regexp_extract(j.path, '[^/]*$') AS file, (CASE WHEN regexp_matches(regexp_replace(h.date_meeting, '^\s+|\s+$', '', 'g'), '^\d{4}-\d{2}-\d{2}$') THEN TRY_CAST(try_strptime(regexp_replace(h.date_meeting, '^\s+|\s+$', '', 'g'), '%Y-%m-%d') AS DATE) WHEN regexp_matches(regexp_replace(h.date_meeting, '^\s+|\s+$', '', 'g'), '^[+-]?(\d+(\.\d*)?|\.\d+)$') THEN (CASE WHEN floor(TRY_CAST(regexp_replace(h.date_meeting, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -693593 AND 2958465 THEN DATE '1899-12-30' + CAST(floor(TRY_CAST(regexp_replace(h.date_meeting, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END) WHEN regexp_matches(regexp_replace(h.date_meeting, '^\s+|\s+$', '', 'g'), '^([A-Za-z]+)\.?\s+(\d{1,2})\s+(\d{4})$') AND (CASE lower(regexp_extract(regexp_replace(h.date_meeting, '^\s+|\s+$', '', 'g'), '^([A-Za-z]+)\.?\s+(\d{1,2})\s+(\d{4})$', 1)) WHEN 'january' THEN 1 WHEN 'february' THEN 2 WHEN 'march' THEN 3 WHEN 'april' THEN 4 WHEN 'may' THEN 5 WHEN 'june' THEN 6 WHEN 'july' THEN 7 WHEN 'august' THEN 8 WHEN 'september' THEN 9 WHEN 'october' THEN 10 WHEN 'november' THEN 11 WHEN 'december' THEN 12 WHEN 'jan' THEN 1 WHEN 'feb' THEN 2 WHEN 'mar' THEN 3 WHEN 'apr' THEN 4 WHEN 'jun' THEN 6 WHEN 'jul' THEN 7 WHEN 'aug' THEN 8 WHEN 'sep' THEN 9 WHEN 'oct' THEN 10 WHEN 'nov' THEN 11 WHEN 'dec' THEN 12 END) IS NOT NULL THEN TRY_CAST(try_strptime(regexp_extract(regexp_replace(h.date_meeting, '^\s+|\s+$', '', 'g'), '^([A-Za-z]+)\.?\s+(\d{1,2})\s+(\d{4})$', 3) || '-' || lpad(CAST(CASE lower(regexp_extract(regexp_replace(h.date_meeting, '^\s+|\s+$', '', 'g'), '^([A-Za-z]+)\.?\s+(\d{1,2})\s+(\d{4})$', 1)) WHEN 'january' THEN 1 WHEN 'february' THEN 2 WHEN 'march' THEN 3 WHEN 'april' THEN 4 WHEN 'may' THEN 5 WHEN 'june' THEN 6 WHEN 'july' THEN 7 WHEN 'august' THEN 8 WHEN 'september' THEN 9 WHEN 'october' THEN 10 WHEN 'november' THEN 11 WHEN 'december' THEN 12 WHEN 'jan' THEN 1 WHEN 'feb' THEN 2 WHEN 'mar' THEN 3 WHEN 'apr' THEN 4 WHEN 'jun' THEN 6 WHEN 'jul' THEN 7 WHEN 'aug' THEN 8 WHEN 'sep' THEN 9 WHEN 'oct' THEN 10 WHEN 'nov' THEN 11 WHEN 'dec' THEN 12 END AS VARCHAR), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(h.date_meeting, '^\s+|\s+$', '', 'g'), '^([A-Za-z]+)\.?\s+(\d{1,2})\s+(\d{4})$', 2), 2, '0'), '%Y-%m-%d') AS DATE) END) AS form_date,
    TRY_CAST(NULLIF(regexp_extract(j.path, 'submissions/(\d{4}-\d{2}-\d{2})/', 1), '') AS DATE) AS date_harvest
  FROM j JOIN form_headers h ON h.path = j.path WHERE h.error_count IS NOT NULL
), latest AS (SELECT board_number, max(date_meeting) AS m FROM history GROUP BY board_number),
up AS (
  SELECT g.project_id, g.row_seq AS seq, g.board_number, coalesce(g.form_date, latest.m) AS date_meeting,
    g.date_harvest, g.file, g.path, CAST(NULL AS VARCHAR) AS project_name, g.record_status, g.construction_status,
    g.site_status, g.design_status, g.meeting_minutes, g.cost_basis, g.pretender_package_type,
    g.posttender_package_type, CAST(NULL AS VARCHAR) AS pre_tender_complete, CAST(NULL AS VARCHAR) AS post_tender_complete,
    CAST(NULL AS VARCHAR) AS pre_tender_documents_reviewed, CAST(NULL AS VARCHAR) AS post_tender_documents_reviewed,
    (CASE WHEN regexp_matches(regexp_replace(g.date_site_purchase, '^\s+|\s+$', '', 'g'), '^\d{4}-\d{2}-\d{2}$') THEN TRY_CAST(try_strptime(regexp_replace(g.date_site_purchase, '^\s+|\s+$', '', 'g'), '%Y-%m-%d') AS DATE) WHEN regexp_matches(regexp_replace(g.date_site_purchase, '^\s+|\s+$', '', 'g'), '^[+-]?(\d+(\.\d*)?|\.\d+)$') THEN (CASE WHEN floor(TRY_CAST(regexp_replace(g.date_site_purchase, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -693593 AND 2958465 THEN DATE '1899-12-30' + CAST(floor(TRY_CAST(regexp_replace(g.date_site_purchase, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END) WHEN regexp_matches(regexp_replace(g.date_site_purchase, '^\s+|\s+$', '', 'g'), '^([A-Za-z]+)\.?\s+(\d{1,2})\s+(\d{4})$') AND (CASE lower(regexp_extract(regexp_replace(g.date_site_purchase, '^\s+|\s+$', '', 'g'), '^([A-Za-z]+)\.?\s+(\d{1,2})\s+(\d{4})$', 1)) WHEN 'january' THEN 1 WHEN 'february' THEN 2 WHEN 'march' THEN 3 WHEN 'april' THEN 4 WHEN 'may' THEN 5 WHEN 'june' THEN 6 WHEN 'july' THEN 7 WHEN 'august' THEN 8 WHEN 'september' THEN 9 WHEN 'october' THEN 10 WHEN 'november' THEN 11 WHEN 'december' THEN 12 WHEN 'jan' THEN 1 WHEN 'feb' THEN 2 WHEN 'mar' THEN 3 WHEN 'apr' THEN 4 WHEN 'jun' THEN 6 WHEN 'jul' THEN 7 WHEN 'aug' THEN 8 WHEN 'sep' THEN 9 WHEN 'oct' THEN 10 WHEN 'nov' THEN 11 WHEN 'dec' THEN 12 END) IS NOT NULL THEN TRY_CAST(try_strptime(regexp_extract(regexp_replace(g.date_site_purchase, '^\s+|\s+$', '', 'g'), '^([A-Za-z]+)\.?\s+(\d{1,2})\s+(\d{4})$', 3) || '-' || lpad(CAST(CASE lower(regexp_extract(regexp_replace(g.date_site_purchase, '^\s+|\s+$', '', 'g'), '^([A-Za-z]+)\.?\s+(\d{1,2})\s+(\d{4})$', 1)) WHEN 'january' THEN 1 WHEN 'february' THEN 2 WHEN 'march' THEN 3 WHEN 'april' THEN 4 WHEN 'may' THEN 5 WHEN 'june' THEN 6 WHEN 'july' THEN 7 WHEN 'august' THEN 8 WHEN 'september' THEN 9 WHEN 'october' THEN 10 WHEN 'november' THEN 11 WHEN 'december' THEN 12 WHEN 'jan' THEN 1 WHEN 'feb' THEN 2 WHEN 'mar' THEN 3 WHEN 'apr' THEN 4 WHEN 'jun' THEN 6 WHEN 'jul' THEN 7 WHEN 'aug' THEN 8 WHEN 'sep' THEN 9 WHEN 'oct' THEN 10 WHEN 'nov' THEN 11 WHEN 'dec' THEN 12 END AS VARCHAR), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(g.date_site_purchase, '^\s+|\s+$', '', 'g'), '^([A-Za-z]+)\.?\s+(\d{1,2})\s+(\d{4})$', 2), 2, '0'), '%Y-%m-%d') AS DATE) END) AS date_site_purchase, (CASE WHEN regexp_matches(regexp_replace(g.date_construction, '^\s+|\s+$', '', 'g'), '^\d{4}-\d{2}-\d{2}$') THEN TRY_CAST(try_strptime(regexp_replace(g.date_construction, '^\s+|\s+$', '', 'g'), '%Y-%m-%d') AS DATE) WHEN regexp_matches(regexp_replace(g.date_construction, '^\s+|\s+$', '', 'g'), '^[+-]?(\d+(\.\d*)?|\.\d+)$') THEN (CASE WHEN floor(TRY_CAST(regexp_replace(g.date_construction, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -693593 AND 2958465 THEN DATE '1899-12-30' + CAST(floor(TRY_CAST(regexp_replace(g.date_construction, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END) WHEN regexp_matches(regexp_replace(g.date_construction, '^\s+|\s+$', '', 'g'), '^([A-Za-z]+)\.?\s+(\d{1,2})\s+(\d{4})$') AND (CASE lower(regexp_extract(regexp_replace(g.date_construction, '^\s+|\s+$', '', 'g'), '^([A-Za-z]+)\.?\s+(\d{1,2})\s+(\d{4})$', 1)) WHEN 'january' THEN 1 WHEN 'february' THEN 2 WHEN 'march' THEN 3 WHEN 'april' THEN 4 WHEN 'may' THEN 5 WHEN 'june' THEN 6 WHEN 'july' THEN 7 WHEN 'august' THEN 8 WHEN 'september' THEN 9 WHEN 'october' THEN 10 WHEN 'november' THEN 11 WHEN 'december' THEN 12 WHEN 'jan' THEN 1 WHEN 'feb' THEN 2 WHEN 'mar' THEN 3 WHEN 'apr' THEN 4 WHEN 'jun' THEN 6 WHEN 'jul' THEN 7 WHEN 'aug' THEN 8 WHEN 'sep' THEN 9 WHEN 'oct' THEN 10 WHEN 'nov' THEN 11 WHEN 'dec' THEN 12 END) IS NOT NULL THEN TRY_CAST(try_strptime(regexp_extract(regexp_replace(g.date_construction, '^\s+|\s+$', '', 'g'), '^([A-Za-z]+)\.?\s+(\d{1,2})\s+(\d{4})$', 3) || '-' || lpad(CAST(CASE lower(regexp_extract(regexp_replace(g.date_construction, '^\s+|\s+$', '', 'g'), '^([A-Za-z]+)\.?\s+(\d{1,2})\s+(\d{4})$', 1)) WHEN 'january' THEN 1 WHEN 'february' THEN 2 WHEN 'march' THEN 3 WHEN 'april' THEN 4 WHEN 'may' THEN 5 WHEN 'june' THEN 6 WHEN 'july' THEN 7 WHEN 'august' THEN 8 WHEN 'september' THEN 9 WHEN 'october' THEN 10 WHEN 'november' THEN 11 WHEN 'december' THEN 12 WHEN 'jan' THEN 1 WHEN 'feb' THEN 2 WHEN 'mar' THEN 3 WHEN 'apr' THEN 4 WHEN 'jun' THEN 6 WHEN 'jul' THEN 7 WHEN 'aug' THEN 8 WHEN 'sep' THEN 9 WHEN 'oct' THEN 10 WHEN 'nov' THEN 11 WHEN 'dec' THEN 12 END AS VARCHAR), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(g.date_construction, '^\s+|\s+$', '', 'g'), '^([A-Za-z]+)\.?\s+(\d{1,2})\s+(\d{4})$', 2), 2, '0'), '%Y-%m-%d') AS DATE) END) AS date_construction,
    (CASE WHEN regexp_matches(regexp_replace(g.date_substantial_completion, '^\s+|\s+$', '', 'g'), '^\d{4}-\d{2}-\d{2}$') THEN TRY_CAST(try_strptime(regexp_replace(g.date_substantial_completion, '^\s+|\s+$', '', 'g'), '%Y-%m-%d') AS DATE) WHEN regexp_matches(regexp_replace(g.date_substantial_completion, '^\s+|\s+$', '', 'g'), '^[+-]?(\d+(\.\d*)?|\.\d+)$') THEN (CASE WHEN floor(TRY_CAST(regexp_replace(g.date_substantial_completion, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -693593 AND 2958465 THEN DATE '1899-12-30' + CAST(floor(TRY_CAST(regexp_replace(g.date_substantial_completion, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END) WHEN regexp_matches(regexp_replace(g.date_substantial_completion, '^\s+|\s+$', '', 'g'), '^([A-Za-z]+)\.?\s+(\d{1,2})\s+(\d{4})$') AND (CASE lower(regexp_extract(regexp_replace(g.date_substantial_completion, '^\s+|\s+$', '', 'g'), '^([A-Za-z]+)\.?\s+(\d{1,2})\s+(\d{4})$', 1)) WHEN 'january' THEN 1 WHEN 'february' THEN 2 WHEN 'march' THEN 3 WHEN 'april' THEN 4 WHEN 'may' THEN 5 WHEN 'june' THEN 6 WHEN 'july' THEN 7 WHEN 'august' THEN 8 WHEN 'september' THEN 9 WHEN 'october' THEN 10 WHEN 'november' THEN 11 WHEN 'december' THEN 12 WHEN 'jan' THEN 1 WHEN 'feb' THEN 2 WHEN 'mar' THEN 3 WHEN 'apr' THEN 4 WHEN 'jun' THEN 6 WHEN 'jul' THEN 7 WHEN 'aug' THEN 8 WHEN 'sep' THEN 9 WHEN 'oct' THEN 10 WHEN 'nov' THEN 11 WHEN 'dec' THEN 12 END) IS NOT NULL THEN TRY_CAST(try_strptime(regexp_extract(regexp_replace(g.date_substantial_completion, '^\s+|\s+$', '', 'g'), '^([A-Za-z]+)\.?\s+(\d{1,2})\s+(\d{4})$', 3) || '-' || lpad(CAST(CASE lower(regexp_extract(regexp_replace(g.date_substantial_completion, '^\s+|\s+$', '', 'g'), '^([A-Za-z]+)\.?\s+(\d{1,2})\s+(\d{4})$', 1)) WHEN 'january' THEN 1 WHEN 'february' THEN 2 WHEN 'march' THEN 3 WHEN 'april' THEN 4 WHEN 'may' THEN 5 WHEN 'june' THEN 6 WHEN 'july' THEN 7 WHEN 'august' THEN 8 WHEN 'september' THEN 9 WHEN 'october' THEN 10 WHEN 'november' THEN 11 WHEN 'december' THEN 12 WHEN 'jan' THEN 1 WHEN 'feb' THEN 2 WHEN 'mar' THEN 3 WHEN 'apr' THEN 4 WHEN 'jun' THEN 6 WHEN 'jul' THEN 7 WHEN 'aug' THEN 8 WHEN 'sep' THEN 9 WHEN 'oct' THEN 10 WHEN 'nov' THEN 11 WHEN 'dec' THEN 12 END AS VARCHAR), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(g.date_substantial_completion, '^\s+|\s+$', '', 'g'), '^([A-Za-z]+)\.?\s+(\d{1,2})\s+(\d{4})$', 2), 2, '0'), '%Y-%m-%d') AS DATE) END) AS date_substantial_completion,
    (CASE WHEN regexp_matches(regexp_replace(g.date_opening, '^\s+|\s+$', '', 'g'), '^\d{4}-\d{2}-\d{2}$') THEN TRY_CAST(try_strptime(regexp_replace(g.date_opening, '^\s+|\s+$', '', 'g'), '%Y-%m-%d') AS DATE) WHEN regexp_matches(regexp_replace(g.date_opening, '^\s+|\s+$', '', 'g'), '^[+-]?(\d+(\.\d*)?|\.\d+)$') THEN (CASE WHEN floor(TRY_CAST(regexp_replace(g.date_opening, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -693593 AND 2958465 THEN DATE '1899-12-30' + CAST(floor(TRY_CAST(regexp_replace(g.date_opening, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END) WHEN regexp_matches(regexp_replace(g.date_opening, '^\s+|\s+$', '', 'g'), '^([A-Za-z]+)\.?\s+(\d{1,2})\s+(\d{4})$') AND (CASE lower(regexp_extract(regexp_replace(g.date_opening, '^\s+|\s+$', '', 'g'), '^([A-Za-z]+)\.?\s+(\d{1,2})\s+(\d{4})$', 1)) WHEN 'january' THEN 1 WHEN 'february' THEN 2 WHEN 'march' THEN 3 WHEN 'april' THEN 4 WHEN 'may' THEN 5 WHEN 'june' THEN 6 WHEN 'july' THEN 7 WHEN 'august' THEN 8 WHEN 'september' THEN 9 WHEN 'october' THEN 10 WHEN 'november' THEN 11 WHEN 'december' THEN 12 WHEN 'jan' THEN 1 WHEN 'feb' THEN 2 WHEN 'mar' THEN 3 WHEN 'apr' THEN 4 WHEN 'jun' THEN 6 WHEN 'jul' THEN 7 WHEN 'aug' THEN 8 WHEN 'sep' THEN 9 WHEN 'oct' THEN 10 WHEN 'nov' THEN 11 WHEN 'dec' THEN 12 END) IS NOT NULL THEN TRY_CAST(try_strptime(regexp_extract(regexp_replace(g.date_opening, '^\s+|\s+$', '', 'g'), '^([A-Za-z]+)\.?\s+(\d{1,2})\s+(\d{4})$', 3) || '-' || lpad(CAST(CASE lower(regexp_extract(regexp_replace(g.date_opening, '^\s+|\s+$', '', 'g'), '^([A-Za-z]+)\.?\s+(\d{1,2})\s+(\d{4})$', 1)) WHEN 'january' THEN 1 WHEN 'february' THEN 2 WHEN 'march' THEN 3 WHEN 'april' THEN 4 WHEN 'may' THEN 5 WHEN 'june' THEN 6 WHEN 'july' THEN 7 WHEN 'august' THEN 8 WHEN 'september' THEN 9 WHEN 'october' THEN 10 WHEN 'november' THEN 11 WHEN 'december' THEN 12 WHEN 'jan' THEN 1 WHEN 'feb' THEN 2 WHEN 'mar' THEN 3 WHEN 'apr' THEN 4 WHEN 'jun' THEN 6 WHEN 'jul' THEN 7 WHEN 'aug' THEN 8 WHEN 'sep' THEN 9 WHEN 'oct' THEN 10 WHEN 'nov' THEN 11 WHEN 'dec' THEN 12 END AS VARCHAR), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(g.date_opening, '^\s+|\s+$', '', 'g'), '^([A-Za-z]+)\.?\s+(\d{1,2})\s+(\d{4})$', 2), 2, '0'), '%Y-%m-%d') AS DATE) END) AS date_opening, (CASE WHEN regexp_matches(regexp_replace(g.date_completion, '^\s+|\s+$', '', 'g'), '^\d{4}-\d{2}-\d{2}$') THEN TRY_CAST(try_strptime(regexp_replace(g.date_completion, '^\s+|\s+$', '', 'g'), '%Y-%m-%d') AS DATE) WHEN regexp_matches(regexp_replace(g.date_completion, '^\s+|\s+$', '', 'g'), '^[+-]?(\d+(\.\d*)?|\.\d+)$') THEN (CASE WHEN floor(TRY_CAST(regexp_replace(g.date_completion, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -693593 AND 2958465 THEN DATE '1899-12-30' + CAST(floor(TRY_CAST(regexp_replace(g.date_completion, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END) WHEN regexp_matches(regexp_replace(g.date_completion, '^\s+|\s+$', '', 'g'), '^([A-Za-z]+)\.?\s+(\d{1,2})\s+(\d{4})$') AND (CASE lower(regexp_extract(regexp_replace(g.date_completion, '^\s+|\s+$', '', 'g'), '^([A-Za-z]+)\.?\s+(\d{1,2})\s+(\d{4})$', 1)) WHEN 'january' THEN 1 WHEN 'february' THEN 2 WHEN 'march' THEN 3 WHEN 'april' THEN 4 WHEN 'may' THEN 5 WHEN 'june' THEN 6 WHEN 'july' THEN 7 WHEN 'august' THEN 8 WHEN 'september' THEN 9 WHEN 'october' THEN 10 WHEN 'november' THEN 11 WHEN 'december' THEN 12 WHEN 'jan' THEN 1 WHEN 'feb' THEN 2 WHEN 'mar' THEN 3 WHEN 'apr' THEN 4 WHEN 'jun' THEN 6 WHEN 'jul' THEN 7 WHEN 'aug' THEN 8 WHEN 'sep' THEN 9 WHEN 'oct' THEN 10 WHEN 'nov' THEN 11 WHEN 'dec' THEN 12 END) IS NOT NULL THEN TRY_CAST(try_strptime(regexp_extract(regexp_replace(g.date_completion, '^\s+|\s+$', '', 'g'), '^([A-Za-z]+)\.?\s+(\d{1,2})\s+(\d{4})$', 3) || '-' || lpad(CAST(CASE lower(regexp_extract(regexp_replace(g.date_completion, '^\s+|\s+$', '', 'g'), '^([A-Za-z]+)\.?\s+(\d{1,2})\s+(\d{4})$', 1)) WHEN 'january' THEN 1 WHEN 'february' THEN 2 WHEN 'march' THEN 3 WHEN 'april' THEN 4 WHEN 'may' THEN 5 WHEN 'june' THEN 6 WHEN 'july' THEN 7 WHEN 'august' THEN 8 WHEN 'september' THEN 9 WHEN 'october' THEN 10 WHEN 'november' THEN 11 WHEN 'december' THEN 12 WHEN 'jan' THEN 1 WHEN 'feb' THEN 2 WHEN 'mar' THEN 3 WHEN 'apr' THEN 4 WHEN 'jun' THEN 6 WHEN 'jul' THEN 7 WHEN 'aug' THEN 8 WHEN 'sep' THEN 9 WHEN 'oct' THEN 10 WHEN 'nov' THEN 11 WHEN 'dec' THEN 12 END AS VARCHAR), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(g.date_completion, '^\s+|\s+$', '', 'g'), '^([A-Za-z]+)\.?\s+(\d{1,2})\s+(\d{4})$', 2), 2, '0'), '%Y-%m-%d') AS DATE) END) AS date_completion,
    TRY_CAST(g.cost_total AS DECIMAL(18,2)) AS cost_total, TRY_CAST(g.square_footage_new AS DOUBLE) AS square_footage_new,
    TRY_CAST(g.square_footage_reno AS DOUBLE) AS square_footage_reno, CAST(NULL AS VARCHAR) AS comments
  FROM g LEFT JOIN latest ON latest.board_number = g.board_number
  WHERE coalesce(g.form_date, latest.m) IS NOT NULL
),
u AS (
  SELECT project_id, seq, board_number, date_meeting, date_harvest, file, path, project_name, record_status, construction_status, site_status, design_status, meeting_minutes, cost_basis, pretender_package_type, posttender_package_type, pre_tender_complete, post_tender_complete, pre_tender_documents_reviewed, post_tender_documents_reviewed, date_site_purchase, date_construction, date_substantial_completion, date_opening, date_completion, cost_total, square_footage_new, square_footage_reno, comments, 1 AS from_upload FROM up
  UNION ALL
  SELECT project_id, seq, board_number, date_meeting, date_harvest, file, path, project_name, record_status, construction_status, site_status, design_status, meeting_minutes, cost_basis, pretender_package_type, posttender_package_type, pre_tender_complete, post_tender_complete, pre_tender_documents_reviewed, post_tender_documents_reviewed, date_site_purchase, date_construction, date_substantial_completion, date_opening, date_completion, cost_total, square_footage_new, square_footage_reno, comments, 0 FROM history
  WHERE NOT (coalesce(date_harvest = DATE '2026-04-01', false) AND project_id IN (SELECT project_id FROM up))
), ud AS (SELECT *, md5(concat_ws(chr(1), project_id, seq::VARCHAR, board_number::VARCHAR, date_meeting::VARCHAR, date_harvest::VARCHAR, file, path, project_name, record_status, construction_status, site_status, design_status, meeting_minutes, cost_basis, pretender_package_type, posttender_package_type, pre_tender_complete, post_tender_complete, pre_tender_documents_reviewed, post_tender_documents_reviewed, date_site_purchase::VARCHAR, date_construction::VARCHAR, date_substantial_completion::VARCHAR, date_opening::VARCHAR, date_completion::VARCHAR, cost_total::VARCHAR, square_footage_new::DECIMAL(38,6)::VARCHAR, square_footage_reno::DECIMAL(38,6)::VARCHAR, comments)) AS _d FROM u),
chosen AS (
  SELECT * FROM ud QUALIFY row_number() OVER (PARTITION BY project_id, date_meeting
    ORDER BY date_harvest DESC NULLS LAST, from_upload DESC, seq DESC NULLS LAST, _d DESC) = 1
), numbered AS (SELECT *, row_number() OVER (PARTITION BY project_id ORDER BY date_meeting ASC NULLS LAST) AS n FROM chosen),
merged AS (
  SELECT project_id || '|' || CAST(n AS VARCHAR) AS event_id, project_id, seq, board_number, date_meeting, date_harvest, file, path, project_name, last_value(record_status IGNORE NULLS) OVER w AS record_status, construction_status, site_status, design_status, meeting_minutes, CASE WHEN cost_basis IN ('Class A', 'Class A Estimate', 'Class B', 'Class B Estimate')
         THEN 'Based on Class A or B Cost Report'
       WHEN cost_basis IN ('Class D', 'Class D Estimate') THEN 'Based on Class C or lower Cost Report'
       WHEN cost_basis IN ('Par analogie aux coûts actuels des projets similaires',
                          'Par analogie avec les projets Kanata Sud et Barrhaven Sud') THEN 'Based on repeat design'
       WHEN cost_basis IN ('Based on Tender results', 'Tender Results') THEN 'Based on Tender Results'
       ELSE cost_basis END AS cost_basis, last_value(pretender_package_type IGNORE NULLS) OVER w AS pretender_package_type, last_value(posttender_package_type IGNORE NULLS) OVER w AS posttender_package_type, last_value(pre_tender_complete IGNORE NULLS) OVER w AS pre_tender_complete, last_value(post_tender_complete IGNORE NULLS) OVER w AS post_tender_complete, last_value(pre_tender_documents_reviewed IGNORE NULLS) OVER w AS pre_tender_documents_reviewed, last_value(post_tender_documents_reviewed IGNORE NULLS) OVER w AS post_tender_documents_reviewed, date_site_purchase, date_construction, date_substantial_completion, date_opening, date_completion, cost_total, square_footage_new, square_footage_reno, comments
  FROM numbered WINDOW w AS (PARTITION BY project_id ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT event_id, project_id, date_meeting, date_harvest, seq, record_status, construction_status, meeting_minutes,
  cost_basis, pretender_package_type, pre_tender_complete, post_tender_complete, date_construction
FROM merged

-- Monthly and basic rows of each workbook full-joined on project_id and stamped.
WITH j AS (
  SELECT coalesce(r.path, b.path) AS path, coalesce(r.project_id, b.project_id) AS project_id,
    coalesce(r.seq, b.seq) AS row_seq, r.path IS NOT NULL AS has_r, b.path IS NOT NULL AS has_b,
    r.record_status, r.construction_status, r.meeting_minutes, r.date_construction, r.date_opening,
    b.location_city, b.location_postal_code
  FROM (SELECT * FROM form_rows WHERE project_id IS NOT NULL AND length(project_id) <> 1) r
  FULL OUTER JOIN (SELECT * FROM form_basic WHERE project_id IS NOT NULL AND length(project_id) <> 1) b
    ON r.path = b.path AND r.project_id = b.project_id
)
SELECT j.path, regexp_extract(j.path, '[^/]*$') AS file, j.project_id, j.row_seq,
  TRY_CAST(split_part(regexp_extract(j.path, '[^/]*$'), ' - ', 1) AS DECIMAL(6,1)) AS board_number,
  h.date_meeting, TRY_CAST(NULLIF(regexp_extract(j.path, 'submissions/(\d{4}-\d{2}-\d{2})/', 1), '') AS DATE) AS date_harvest,
  CASE WHEN has_r THEN true END AS monthly, CASE WHEN has_b THEN true END AS basic_info,
  j.record_status, j.construction_status, j.meeting_minutes, j.date_construction, j.location_city, j.location_postal_code
FROM j LEFT JOIN form_headers h ON h.path = j.path

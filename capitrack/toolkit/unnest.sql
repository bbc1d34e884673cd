-- Every project with its commitment versions, one empty row when it has none.
SELECT p.project_id, TRY_CAST(regexp_extract(c.event_id, '([^|]*)$', 1) AS BIGINT) AS version, c.event_id, c.date_construction, c.date_opening
FROM projects p LEFT JOIN commitments c ON c.project_id = p.project_id

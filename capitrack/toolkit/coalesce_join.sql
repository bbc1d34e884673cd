-- Status dates filled from the latest commitment.
WITH c AS (SELECT * FROM commitments QUALIFY row_number() OVER (PARTITION BY project_id ORDER BY TRY_CAST(regexp_extract(event_id, '([^|]*)$', 1) AS BIGINT) DESC NULLS LAST, event_id DESC) = 1)
SELECT s.project_id, coalesce(s.date_construction, c.date_construction) AS date_construction, coalesce(s.date_opening, c.date_opening) AS date_opening
FROM project_status s LEFT JOIN c ON c.project_id = s.project_id

-- Summed event funding over the first event's amount, on every event row.
WITH f AS (
  SELECT project_id, funding_total AS first FROM project_events
  QUALIFY row_number() OVER (PARTITION BY project_id
          ORDER BY event_date ASC NULLS LAST, event_number ASC NULLS LAST, funding_total ASC NULLS LAST) = 1
), s AS (SELECT project_id, sum(funding_total) AS total FROM project_events GROUP BY project_id)
SELECT e.project_id, e.event_number, e.event_date,
  CASE WHEN f.first <> 0 THEN s.total::DOUBLE / f.first::DOUBLE END AS ratio
FROM project_events e JOIN f USING (project_id) JOIN s USING (project_id)

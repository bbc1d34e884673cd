-- First and total child-care amounts for projects with several events and an ATP.
WITH f AS (
  SELECT project_id, funding_cc AS first_cc FROM project_events
  QUALIFY row_number() OVER (PARTITION BY project_id
          ORDER BY event_date ASC NULLS LAST, event_number ASC NULLS LAST, funding_cc ASC NULLS LAST) = 1
), g AS (
  SELECT project_id, count(*) AS n, bool_or(event_type = 'ATP') AS atp, sum(funding_cc)::DECIMAL(18,2) AS total_cc
  FROM project_events GROUP BY project_id
)
SELECT g.project_id, f.first_cc, g.total_cc,
  CASE WHEN f.first_cc <> 0 THEN g.total_cc::DOUBLE / f.first_cc::DOUBLE END AS ratio
FROM g JOIN f USING (project_id) WHERE g.n > 1 AND coalesce(g.atp, false)

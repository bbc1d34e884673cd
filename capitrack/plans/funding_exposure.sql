-- Exposure if child-care costs grow to 1.25 times the original amount.
WITH f AS (
  SELECT project_id, funding_cc AS first_cc FROM project_events
  QUALIFY row_number() OVER (PARTITION BY project_id
          ORDER BY event_date ASC NULLS LAST, event_number ASC NULLS LAST, funding_cc ASC NULLS LAST) = 1
), g AS (
  SELECT project_id, count(*) AS n, bool_or(event_type = 'ATP') AS atp, sum(funding_cc) AS total_cc
  FROM project_events GROUP BY project_id
), growth AS (
  SELECT g.project_id, f.first_cc,
    CASE WHEN f.first_cc <> 0 THEN g.total_cc::DOUBLE / f.first_cc::DOUBLE END AS ratio
  FROM g JOIN f USING (project_id) WHERE g.n > 1 AND coalesce(g.atp, false)
), j AS (
  SELECT p.project_id, coalesce(gr.ratio, 1.0) AS ratio, coalesce(gr.first_cc, p.funding_cc)::DOUBLE AS original
  FROM projects p LEFT JOIN growth gr USING (project_id) WHERE p.funding_cc IS NOT NULL
)
SELECT project_id, ratio, original,
  CASE WHEN (1.25 - ratio) * original < 0 THEN 0.0 ELSE (1.25 - ratio) * original END AS exposure
FROM j

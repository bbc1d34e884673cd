-- Summed child-care funding over the first event's amount.
WITH g AS (SELECT project_id, first(funding_cc ORDER BY event_number ASC NULLS LAST, event_date ASC NULLS LAST, funding_cc ASC NULLS LAST) AS f, sum(funding_cc) AS s FROM project_events GROUP BY project_id)
SELECT e.project_id, e.event_id, e.event_number, CASE WHEN g.f <> 0 THEN g.s::DOUBLE / g.f::DOUBLE END AS ratio
FROM project_events e LEFT JOIN g ON g.project_id = e.project_id

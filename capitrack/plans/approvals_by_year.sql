WITH per AS (
    SELECT p.board_number, year(e.event_date) - CASE WHEN month(e.event_date) < 4 THEN 1 ELSE 0 END AS y, count(*) AS events,
           sum(coalesce(e.funding_total, 0)) AS funding, sum(coalesce(e.funding_cc, 0)) AS funding_cc,
           sum(coalesce(e.scope_cc_spaces_added, 0)) AS cc_spaces
    FROM (SELECT DISTINCT * FROM project_events) e LEFT JOIN projects p USING (project_id)
    GROUP BY ALL)
SELECT a.board_number, CAST(a.y AS VARCHAR) || '-' || right(CAST(a.y + 1 AS VARCHAR), 2) AS fiscal_year,
       a.events, CAST(a.funding AS DECIMAL(28,2)) AS funding, CAST(a.funding_cc AS DECIMAL(28,2)) AS funding_cc,
       CAST(a.cc_spaces AS BIGINT) AS cc_spaces,
       CAST((SELECT sum(b.funding) FROM per b WHERE b.board_number IS NOT DISTINCT FROM a.board_number AND b.y <= a.y) AS DECIMAL(28,2)) AS funding_to_date
FROM per a

-- Mean of amount over prior cumulative funding across ATP events since 2020.
SELECT count(*) AS events, avg(u) AS mean_uplift FROM (
  SELECT funding_total::DOUBLE / (cumulative_funding - funding_total)::DOUBLE AS u FROM project_events
  WHERE event_type = 'ATP' AND year(event_date) >= 2020 AND (cumulative_funding - funding_total) <> 0)
WHERE u IS NOT NULL AND NOT isnan(u)

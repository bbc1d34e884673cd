WITH h AS (SELECT DISTINCT project_id, date_harvest, date_meeting, seq, date_opening FROM history),
state AS (
    SELECT project_id, date_meeting, date_opening FROM h
    QUALIFY row_number() OVER (PARTITION BY project_id ORDER BY date_harvest DESC NULLS LAST, date_meeting DESC NULLS LAST,
                               seq DESC NULLS LAST, date_opening DESC NULLS LAST) = 1),
kept AS (
    SELECT * FROM h
    QUALIFY row_number() OVER (PARTITION BY project_id, date_meeting ORDER BY date_harvest DESC NULLS LAST, seq DESC NULLS LAST,
                               date_opening DESC NULLS LAST) = 1),
errors AS (
    SELECT datediff('month', k.date_meeting, k.date_opening) AS lead, datediff('day', k.date_opening, s.date_opening) AS days
    FROM kept k JOIN state s USING (project_id)
    WHERE s.date_opening <= s.date_meeting AND k.date_opening > k.date_meeting),
shares AS (
    SELECT lead, count(*) AS forecasts, quantile_disc(days, 0.5) AS likely, quantile_disc(days, 0.9) AS late FROM errors GROUP BY lead)
SELECT project_id, date_meeting, date_opening, CAST(datediff('month', date_meeting, date_opening) AS INT) AS lead_months,
       coalesce(forecasts, 0) AS forecasts, date_opening + CAST(likely AS INT) AS likely_opening, date_opening + CAST(late AS INT) AS late_opening
FROM state LEFT JOIN shares ON lead = datediff('month', date_meeting, date_opening)
WHERE date_opening > date_meeting

WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY project_id, date_meeting
                                 ORDER BY date_harvest DESC NULLS LAST, seq DESC NULLS LAST, meeting_minutes DESC NULLS LAST) AS n,
           coalesce(length(regexp_replace(meeting_minutes, '[\s\p{Z}]', '', 'g')), 0) = 0 AS blank
    FROM (SELECT DISTINCT project_id, date_meeting, date_harvest, seq, meeting_minutes FROM history)),
firsts AS (SELECT project_id, date_meeting, min(n) FILTER (NOT blank) AS written FROM ranked GROUP BY ALL)
SELECT f.project_id, f.date_meeting, a.seq AS kept_seq, b.seq AS source_seq, b.meeting_minutes, coalesce(f.written > 1, false) AS restored
FROM firsts f JOIN ranked a ON a.project_id = f.project_id AND a.date_meeting = f.date_meeting AND a.n = 1
LEFT JOIN ranked b ON b.project_id = f.project_id AND b.date_meeting = f.date_meeting AND b.n = f.written

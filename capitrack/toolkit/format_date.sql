-- Meeting headings, ISO text and year.
SELECT seq, project_id, strftime(date_meeting, '%B %d, %Y') AS heading, strftime(date_meeting, '%Y-%m-%d') AS iso, year(date_meeting) AS year FROM history

-- History with two new typed, empty columns.
SELECT seq, project_id, date_meeting, CAST(NULL AS VARCHAR) AS risk_rating, CAST(NULL AS DECIMAL(18,2)) AS cost_fte
FROM history

-- Versions, versions with a construction date, and their latest opening per project.
SELECT project_id, count(*) AS versions, count(*) FILTER (WHERE date_construction IS NOT NULL) AS with_construction,
  max(date_opening) FILTER (WHERE date_construction IS NOT NULL) AS latest_opening FROM commitments GROUP BY project_id

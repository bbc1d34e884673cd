-- The projects table as stored.
SELECT * FROM projects

-- Status rows of primary capital projects under way or on hold.
SELECT * FROM project_status WHERE primary_capital_project AND construction_status IN ('In Progress', 'On Hold')

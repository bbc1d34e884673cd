-- Primary capital projects whose status is exactly 'In Progress'.
SELECT p.project_id, p.board_number
FROM projects p JOIN project_status s ON s.project_id = p.project_id
WHERE s.primary_capital_project AND s.construction_status = 'In Progress'

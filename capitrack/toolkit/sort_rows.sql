-- Projects with their status (order is checked separately).
SELECT p.project_id, p.board_number, s.construction_status FROM projects p LEFT JOIN project_status s ON s.project_id = p.project_id

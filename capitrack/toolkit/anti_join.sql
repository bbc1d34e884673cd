-- Projects without history.
SELECT project_id, board_number FROM projects p WHERE NOT EXISTS (SELECT 1 FROM history h WHERE h.project_id = p.project_id)

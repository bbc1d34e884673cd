-- History rows with their board's name and region.
SELECT h.board_number, h.seq, h.project_id, b.board_name, b.region FROM history h LEFT JOIN boards b ON b.board_number = h.board_number

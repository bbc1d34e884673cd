-- Board label and name from the workbook header.
SELECT path, board_number_name, regexp_split_to_array(board_number_name, '\s*-\s*')[1] AS board_label, CASE WHEN contains(board_number_name, '-') THEN regexp_replace(board_number_name, '^[^-]*-\s*', '') END AS board_name FROM form_headers

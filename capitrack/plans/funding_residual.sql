-- Total funding less the six program amounts, with the board's name.
SELECT p.project_id, p.board_number, b.board_name,
  (p.funding_total - p.funding_lp - p.funding_cp - p.funding_fdk - p.funding_cc - p.funding_eo - p.funding_chr)::DECIMAL(18,2) AS funding_other
FROM projects p LEFT JOIN boards b ON b.board_number = p.board_number

-- All history rows with residual funding and a most-recent-meeting flag.
WITH mx AS (SELECT project_id, max(date_meeting) AS m FROM history GROUP BY project_id),
res AS (
  SELECT p.project_id, b.board_name,
    (p.funding_total - p.funding_lp - p.funding_cp - p.funding_fdk - p.funding_cc - p.funding_eo - p.funding_chr)::DECIMAL(18,2) AS funding_other
  FROM projects p LEFT JOIN boards b ON b.board_number = p.board_number
)
SELECT h.seq, h.project_id, h.date_meeting, h.date_harvest, res.board_name, res.funding_other,
  coalesce(h.date_meeting = mx.m, false) AS is_most_recent
FROM history h LEFT JOIN mx ON mx.project_id = h.project_id LEFT JOIN res ON res.project_id = h.project_id

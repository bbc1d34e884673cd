-- Per-board funding totals plus a grand-total row.
SELECT board_number, false AS is_total, count(*) AS projects, sum(funding_total)::DECIMAL(18,2) AS funding_total,
  sum(funding_cc)::DECIMAL(18,2) AS funding_cc, sum(funding_fdk)::DECIMAL(18,2) AS funding_fdk
FROM projects GROUP BY board_number
UNION ALL
SELECT NULL, true, count(*), sum(funding_total)::DECIMAL(18,2), sum(funding_cc)::DECIMAL(18,2),
  sum(funding_fdk)::DECIMAL(18,2) FROM projects

-- Over-budget current rows: count and total cost over total funding.
SELECT count(*) AS projects, CASE WHEN sum(f) <> 0 THEN sum(c) / sum(f) END AS ratio FROM (
  SELECT coalesce(total_cost, 0)::DOUBLE AS c, coalesce(total_funding, 0)::DOUBLE AS f
  FROM period_report WHERE period = '2023-24') WHERE c > f

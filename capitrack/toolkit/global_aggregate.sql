-- Whole-history cost figures with the exact median.
SELECT count(*) AS rows, count(cost_total) AS reported, sum(cost_total) AS total, avg(cost_total) AS mean,
  quantile_cont(cost_total::DOUBLE, 0.5) AS median FROM history

-- Every month end's snapshot of history, counted per board and construction status.
WITH months AS (
  SELECT last_day(CAST(unnest(generate_series(date_trunc('month', min(date_harvest)), date_trunc('month', max(date_harvest)),
                                              INTERVAL 1 MONTH)) AS DATE)) AS month_end
  FROM history
), states AS (
  SELECT m.month_end, h.project_id, h.board_number, h.construction_status, h.cost_total
  FROM months m JOIN history h ON h.date_harvest <= m.month_end
  QUALIFY row_number() OVER (PARTITION BY m.month_end, h.project_id
          ORDER BY date_harvest DESC, date_meeting DESC NULLS LAST, seq DESC NULLS LAST, board_number DESC NULLS LAST,
                   construction_status DESC NULLS LAST, cost_total DESC NULLS LAST) = 1
)
SELECT month_end, board_number, construction_status, count(*) AS projects, sum(cost_total) AS cost_total
FROM states GROUP BY ALL

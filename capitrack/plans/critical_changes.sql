-- Both of a project's two latest rows when they differ in a critical column (NULL equals NULL).
WITH h AS (SELECT *, md5(concat_ws(chr(1), project_id, date_harvest::VARCHAR, date_meeting::VARCHAR, seq::VARCHAR, cost_total::VARCHAR, construction_status, square_footage_new::DECIMAL(38,6)::VARCHAR, square_footage_reno::DECIMAL(38,6)::VARCHAR, date_site_purchase::VARCHAR, date_construction::VARCHAR, date_substantial_completion::VARCHAR, date_opening::VARCHAR, date_completion::VARCHAR)) AS _d FROM history),
r AS (
  SELECT *, row_number() OVER (PARTITION BY project_id
         ORDER BY date_harvest DESC NULLS LAST, date_meeting DESC NULLS LAST, seq DESC NULLS LAST, _d DESC) AS rank
  FROM h
), top2 AS (SELECT * FROM r WHERE rank <= 2),
changed AS (
  SELECT a.project_id FROM top2 a JOIN top2 b ON a.project_id = b.project_id AND a.rank = 1 AND b.rank = 2
  WHERE a.cost_total IS DISTINCT FROM b.cost_total
     OR a.construction_status IS DISTINCT FROM b.construction_status
     OR a.square_footage_new IS DISTINCT FROM b.square_footage_new
     OR a.square_footage_reno IS DISTINCT FROM b.square_footage_reno
     OR a.date_site_purchase IS DISTINCT FROM b.date_site_purchase
     OR a.date_construction IS DISTINCT FROM b.date_construction
     OR a.date_substantial_completion IS DISTINCT FROM b.date_substantial_completion
     OR a.date_opening IS DISTINCT FROM b.date_opening
     OR a.date_completion IS DISTINCT FROM b.date_completion
)
SELECT project_id, CAST(rank AS INTEGER) AS rank, seq, date_harvest, date_meeting, cost_total, construction_status
FROM top2 WHERE project_id IN (SELECT project_id FROM changed)

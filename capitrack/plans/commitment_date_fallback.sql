-- Snapshot milestone dates with NULLs filled from the latest commitment.
WITH snap AS (
  SELECT * FROM (SELECT *, md5(concat_ws(chr(1), project_id, date_harvest::VARCHAR, date_meeting::VARCHAR, seq::VARCHAR, date_site_purchase::VARCHAR, date_construction::VARCHAR, date_substantial_completion::VARCHAR, date_opening::VARCHAR, date_completion::VARCHAR)) AS _d FROM history) h
  QUALIFY row_number() OVER (PARTITION BY project_id
          ORDER BY date_harvest DESC NULLS LAST, date_meeting DESC NULLS LAST, seq DESC NULLS LAST, _d DESC) = 1
), lc AS (
  SELECT * FROM commitments
  QUALIFY row_number() OVER (PARTITION BY project_id
          ORDER BY TRY_CAST(split_part(event_id, '|', -1) AS BIGINT) DESC NULLS LAST, event_id DESC) = 1
)
SELECT s.project_id,
  coalesce(s.date_site_purchase, c.date_site_purchase) AS date_site_purchase,
  coalesce(s.date_construction, c.date_construction) AS date_construction,
  coalesce(s.date_substantial_completion, c.date_substantial_completion) AS date_substantial_completion,
  coalesce(s.date_opening, c.date_opening) AS date_opening,
  coalesce(s.date_completion, c.date_completion) AS date_completion
FROM snap s LEFT JOIN lc c ON c.project_id = s.project_id

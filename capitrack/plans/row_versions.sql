-- Versions of each project's snapshot row with validity by harvest date.
WITH hd AS (SELECT DISTINCT date_harvest AS h FROM history WHERE date_harvest IS NOT NULL),
h AS (SELECT *, md5(concat_ws(chr(1), project_id, date_harvest::VARCHAR, date_meeting::VARCHAR, seq::VARCHAR)) AS _d FROM history),
snap_at AS (
  SELECT p.project_id, hd.h,
    (SELECT seq FROM h x WHERE x.project_id = p.project_id AND (x.date_harvest <= hd.h OR x.date_harvest IS NULL)
     ORDER BY x.date_harvest DESC NULLS LAST, x.date_meeting DESC NULLS LAST, x.seq DESC NULLS LAST, x._d DESC LIMIT 1) AS seq,
    (SELECT date_meeting FROM h x WHERE x.project_id = p.project_id AND (x.date_harvest <= hd.h OR x.date_harvest IS NULL)
     ORDER BY x.date_harvest DESC NULLS LAST, x.date_meeting DESC NULLS LAST, x.seq DESC NULLS LAST, x._d DESC LIMIT 1) AS date_meeting
  FROM (SELECT DISTINCT project_id FROM history) p, hd
), v AS (
  SELECT * FROM snap_at WHERE seq IS NOT NULL
  QUALIFY lag(seq) OVER (PARTITION BY project_id ORDER BY h) IS DISTINCT FROM seq
)
SELECT project_id, h AS valid_from, lead(h) OVER (PARTITION BY project_id ORDER BY h) AS valid_to, seq, date_meeting
FROM v

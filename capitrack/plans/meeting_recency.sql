-- Days since each board's reported meeting (its first snapshot row by project_id) and analyst counts.
WITH snap AS (
  SELECT project_id, board_number, date_meeting
  FROM (SELECT *, md5(concat_ws(chr(1), project_id, board_number::VARCHAR, date_meeting::VARCHAR,
                                date_harvest::VARCHAR, seq::VARCHAR)) AS _d FROM history)
  QUALIFY row_number() OVER (PARTITION BY project_id
          ORDER BY date_harvest DESC NULLS LAST, date_meeting DESC NULLS LAST, seq DESC NULLS LAST, _d DESC) = 1
), firsts AS (SELECT board_number, arg_min(date_meeting, project_id) AS date_meeting FROM snap GROUP BY board_number),
rec AS (
  SELECT f.board_number, b.analyst, f.date_meeting,
    CAST(date_diff('day', f.date_meeting, DATE '2026-04-01') AS INTEGER) AS days_since
  FROM firsts f LEFT JOIN boards b ON b.board_number = f.board_number
)
SELECT board_number, analyst, date_meeting, days_since, days_since < 31 AS recent,
  count(*) OVER (PARTITION BY analyst) AS analyst_boards,
  count(*) FILTER (WHERE days_since < 31) OVER (PARTITION BY analyst) AS analyst_recent
FROM rec

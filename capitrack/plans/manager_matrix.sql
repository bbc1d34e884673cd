-- Two lines per analyst and board position.
WITH snap AS (
  SELECT project_id, board_number, date_meeting
  FROM (SELECT *, md5(concat_ws(chr(1), project_id, board_number::VARCHAR, date_meeting::VARCHAR,
                                date_harvest::VARCHAR, seq::VARCHAR)) AS _d FROM history)
  QUALIFY row_number() OVER (PARTITION BY project_id
          ORDER BY date_harvest DESC NULLS LAST, date_meeting DESC NULLS LAST, seq DESC NULLS LAST, _d DESC) = 1
), firsts AS (SELECT board_number, arg_min(date_meeting, project_id) AS date_meeting FROM snap GROUP BY board_number),
rec AS (
  SELECT f.board_number, b.analyst, b.board_name,
    CAST(date_diff('day', f.date_meeting, DATE '2026-04-01') AS INTEGER) AS days_since
  FROM firsts f LEFT JOIN boards b ON b.board_number = f.board_number
  WHERE b.analyst IS NOT NULL
), pos AS (
  SELECT r.*, c.manager, CAST(row_number() OVER (PARTITION BY r.analyst ORDER BY r.board_number) AS INTEGER) AS position
  FROM rec r LEFT JOIN contacts c ON c.name = r.analyst
)
SELECT manager, analyst, 'School Board:' AS line, position, board_name AS value FROM pos
UNION ALL
SELECT manager, analyst, 'Days Since Last Meeting:', position, CAST(days_since AS VARCHAR) FROM pos

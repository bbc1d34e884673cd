-- A project's minutes on each of its board's slots.
WITH h AS (SELECT *, md5(concat_ws(chr(1), project_id, board_number::VARCHAR, date_meeting::VARCHAR, date_harvest::VARCHAR, seq::VARCHAR, meeting_minutes)) AS _d FROM history),
slots AS (
  SELECT board_number, slot, date_meeting
  FROM (SELECT board_number, date_meeting, row_number() OVER (PARTITION BY board_number ORDER BY date_meeting DESC) AS slot
        FROM (SELECT DISTINCT board_number, date_meeting FROM history WHERE date_meeting IS NOT NULL))
  WHERE slot <= 24
), pb AS (SELECT project_id, max(board_number) AS board_number FROM history GROUP BY project_id),
m AS (
  SELECT project_id, date_meeting, meeting_minutes FROM h
  QUALIFY row_number() OVER (PARTITION BY project_id, date_meeting
          ORDER BY date_harvest DESC NULLS LAST, seq DESC NULLS LAST, _d DESC) = 1
)
SELECT pb.project_id, CAST(s.slot AS INTEGER) AS slot, m.meeting_minutes
FROM pb JOIN slots s ON s.board_number = pb.board_number
LEFT JOIN m ON m.project_id = pb.project_id AND m.date_meeting = s.date_meeting

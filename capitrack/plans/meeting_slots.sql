-- Each board's 24 latest distinct meeting dates with headings.
SELECT board_number, CAST(slot AS INTEGER) AS slot, date_meeting, strftime(date_meeting, '%B %d, %Y') AS heading
FROM (SELECT board_number, date_meeting, row_number() OVER (PARTITION BY board_number ORDER BY date_meeting DESC) AS slot
      FROM (SELECT DISTINCT board_number, date_meeting FROM history WHERE date_meeting IS NOT NULL))
WHERE slot <= 24

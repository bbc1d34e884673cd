-- Distinct board meetings.
SELECT DISTINCT board_number, date_meeting FROM history

-- Tender mentions, first dollar amount and the word after ATP in the minutes.
SELECT seq, project_id, regexp_matches(meeting_minutes, 'Tender') AS mentions_tender,
  NULLIF(regexp_extract(meeting_minutes, '\$[0-9][0-9,]*'), '') AS first_amount, NULLIF(regexp_extract(meeting_minutes, 'ATP (\S+)', 1), '') AS after_atp FROM history

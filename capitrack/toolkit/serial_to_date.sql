-- Serial meeting dates as dates.
SELECT path, date_meeting, CASE WHEN regexp_matches(regexp_replace(date_meeting, '^\s+|\s+$', '', 'g'), '^[+-]?(\d+(\.\d*)?|\.\d+)$') THEN (CASE WHEN floor(TRY_CAST(regexp_replace(date_meeting, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -693593 AND 2958465 THEN DATE '1899-12-30' + CAST(floor(TRY_CAST(regexp_replace(date_meeting, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END) END AS serial_date FROM form_headers

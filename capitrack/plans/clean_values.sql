-- Typed dates, areas and costs from the monthly table, with status recomputed.
WITH c AS (
  SELECT r.seq, r.path, (CASE WHEN floor((CASE WHEN r.date_construction IN ('N/A', 'Unknown ATM', 'Same as above', 'Not Applicable', '?') THEN NULL WHEN regexp_matches(regexp_replace(r.date_construction, 'sq.ft| |,|sq ft|approx|''', '', 'g'), '\p{L}') THEN NULL ELSE TRY_CAST(regexp_replace(r.date_construction, 'sq.ft| |,|sq ft|approx|''', '', 'g') AS DOUBLE) END)) BETWEEN -693593 AND 2958465 THEN DATE '1899-12-30' + CAST(floor((CASE WHEN r.date_construction IN ('N/A', 'Unknown ATM', 'Same as above', 'Not Applicable', '?') THEN NULL WHEN regexp_matches(regexp_replace(r.date_construction, 'sq.ft| |,|sq ft|approx|''', '', 'g'), '\p{L}') THEN NULL ELSE TRY_CAST(regexp_replace(r.date_construction, 'sq.ft| |,|sq ft|approx|''', '', 'g') AS DOUBLE) END)) AS INTEGER) END) AS date_construction, (CASE WHEN floor((CASE WHEN r.date_opening IN ('N/A', 'Unknown ATM', 'Same as above', 'Not Applicable', '?') THEN NULL WHEN regexp_matches(regexp_replace(r.date_opening, 'sq.ft| |,|sq ft|approx|''', '', 'g'), '\p{L}') THEN NULL ELSE TRY_CAST(regexp_replace(r.date_opening, 'sq.ft| |,|sq ft|approx|''', '', 'g') AS DOUBLE) END)) BETWEEN -693593 AND 2958465 THEN DATE '1899-12-30' + CAST(floor((CASE WHEN r.date_opening IN ('N/A', 'Unknown ATM', 'Same as above', 'Not Applicable', '?') THEN NULL WHEN regexp_matches(regexp_replace(r.date_opening, 'sq.ft| |,|sq ft|approx|''', '', 'g'), '\p{L}') THEN NULL ELSE TRY_CAST(regexp_replace(r.date_opening, 'sq.ft| |,|sq ft|approx|''', '', 'g') AS DOUBLE) END)) AS INTEGER) END) AS date_opening,
    (CASE WHEN floor((CASE WHEN r.date_completion IN ('N/A', 'Unknown ATM', 'Same as above', 'Not Applicable', '?') THEN NULL WHEN regexp_matches(regexp_replace(r.date_completion, 'sq.ft| |,|sq ft|approx|''', '', 'g'), '\p{L}') THEN NULL ELSE TRY_CAST(regexp_replace(r.date_completion, 'sq.ft| |,|sq ft|approx|''', '', 'g') AS DOUBLE) END)) BETWEEN -693593 AND 2958465 THEN DATE '1899-12-30' + CAST(floor((CASE WHEN r.date_completion IN ('N/A', 'Unknown ATM', 'Same as above', 'Not Applicable', '?') THEN NULL WHEN regexp_matches(regexp_replace(r.date_completion, 'sq.ft| |,|sq ft|approx|''', '', 'g'), '\p{L}') THEN NULL ELSE TRY_CAST(regexp_replace(r.date_completion, 'sq.ft| |,|sq ft|approx|''', '', 'g') AS DOUBLE) END)) AS INTEGER) END) AS date_completion, (CASE WHEN r.square_footage_new IN ('N/A', 'Unknown ATM', 'Same as above', 'Not Applicable', '?') THEN NULL WHEN regexp_matches(regexp_replace(r.square_footage_new, 'sq.ft| |,|sq ft|approx|''', '', 'g'), '\p{L}') THEN NULL ELSE TRY_CAST(regexp_replace(r.square_footage_new, 'sq.ft| |,|sq ft|approx|''', '', 'g') AS DOUBLE) END) AS square_footage_new,
    TRY_CAST(r.cost_total AS DOUBLE) AS cost_total, (CASE WHEN regexp_matches(regexp_replace(h.date_meeting, '^\s+|\s+$', '', 'g'), '^\d{4}-\d{2}-\d{2}$') THEN TRY_CAST(try_strptime(regexp_replace(h.date_meeting, '^\s+|\s+$', '', 'g'), '%Y-%m-%d') AS DATE) WHEN regexp_matches(regexp_replace(h.date_meeting, '^\s+|\s+$', '', 'g'), '^[+-]?(\d+(\.\d*)?|\.\d+)$') THEN (CASE WHEN floor(TRY_CAST(regexp_replace(h.date_meeting, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -693593 AND 2958465 THEN DATE '1899-12-30' + CAST(floor(TRY_CAST(regexp_replace(h.date_meeting, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END) WHEN regexp_matches(regexp_replace(h.date_meeting, '^\s+|\s+$', '', 'g'), '^([A-Za-z]+)\.?\s+(\d{1,2})\s+(\d{4})$') AND (CASE lower(regexp_extract(regexp_replace(h.date_meeting, '^\s+|\s+$', '', 'g'), '^([A-Za-z]+)\.?\s+(\d{1,2})\s+(\d{4})$', 1)) WHEN 'january' THEN 1 WHEN 'february' THEN 2 WHEN 'march' THEN 3 WHEN 'april' THEN 4 WHEN 'may' THEN 5 WHEN 'june' THEN 6 WHEN 'july' THEN 7 WHEN 'august' THEN 8 WHEN 'september' THEN 9 WHEN 'october' THEN 10 WHEN 'november' THEN 11 WHEN 'december' THEN 12 WHEN 'jan' THEN 1 WHEN 'feb' THEN 2 WHEN 'mar' THEN 3 WHEN 'apr' THEN 4 WHEN 'jun' THEN 6 WHEN 'jul' THEN 7 WHEN 'aug' THEN 8 WHEN 'sep' THEN 9 WHEN 'oct' THEN 10 WHEN 'nov' THEN 11 WHEN 'dec' THEN 12 END) IS NOT NULL THEN TRY_CAST(try_strptime(regexp_extract(regexp_replace(h.date_meeting, '^\s+|\s+$', '', 'g'), '^([A-Za-z]+)\.?\s+(\d{1,2})\s+(\d{4})$', 3) || '-' || lpad(CAST(CASE lower(regexp_extract(regexp_replace(h.date_meeting, '^\s+|\s+$', '', 'g'), '^([A-Za-z]+)\.?\s+(\d{1,2})\s+(\d{4})$', 1)) WHEN 'january' THEN 1 WHEN 'february' THEN 2 WHEN 'march' THEN 3 WHEN 'april' THEN 4 WHEN 'may' THEN 5 WHEN 'june' THEN 6 WHEN 'july' THEN 7 WHEN 'august' THEN 8 WHEN 'september' THEN 9 WHEN 'october' THEN 10 WHEN 'november' THEN 11 WHEN 'december' THEN 12 WHEN 'jan' THEN 1 WHEN 'feb' THEN 2 WHEN 'mar' THEN 3 WHEN 'apr' THEN 4 WHEN 'jun' THEN 6 WHEN 'jul' THEN 7 WHEN 'aug' THEN 8 WHEN 'sep' THEN 9 WHEN 'oct' THEN 10 WHEN 'nov' THEN 11 WHEN 'dec' THEN 12 END AS VARCHAR), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(h.date_meeting, '^\s+|\s+$', '', 'g'), '^([A-Za-z]+)\.?\s+(\d{1,2})\s+(\d{4})$', 2), 2, '0'), '%Y-%m-%d') AS DATE) END) AS date_meeting
  FROM form_rows r LEFT JOIN form_headers h ON h.path = r.path
)
SELECT seq, path, date_construction, date_opening, date_completion, square_footage_new, cost_total,
  CASE WHEN date_completion <= date_meeting THEN 'Complete' WHEN date_opening <= date_meeting THEN 'Open'
       WHEN date_construction <= date_meeting THEN 'Under Construction'
       WHEN date_construction > date_meeting THEN 'Planning' END AS construction_status
FROM c

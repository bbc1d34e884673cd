-- Earliest and latest milestone per history row.
SELECT seq, project_id, least(date_site_purchase, date_construction, date_substantial_completion, date_opening, date_completion) AS earliest, greatest(date_site_purchase, date_construction, date_substantial_completion, date_opening, date_completion) AS latest FROM history

-- Status and tender fields carried down per project.
SELECT seq, project_id, date_meeting, date_harvest, last_value(record_status IGNORE NULLS) OVER w AS record_status, last_value(pretender_package_type IGNORE NULLS) OVER w AS pretender_package_type, last_value(pre_tender_complete IGNORE NULLS) OVER w AS pre_tender_complete, last_value(post_tender_complete IGNORE NULLS) OVER w AS post_tender_complete
FROM (SELECT *, md5(concat_ws(chr(1), project_id, date_harvest::VARCHAR, date_meeting::VARCHAR, seq::VARCHAR, record_status, pretender_package_type, pre_tender_complete, post_tender_complete)) AS _d FROM history) h WINDOW w AS (PARTITION BY project_id ORDER BY date_meeting ASC NULLS LAST, date_harvest ASC NULLS LAST, seq ASC NULLS LAST, _d ASC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)

-- The current snapshot: one row per project.
SELECT * FROM (SELECT * EXCLUDE (_d) FROM (SELECT *, md5(concat_ws(chr(1), project_id, seq::VARCHAR, board_number::VARCHAR, date_meeting::VARCHAR, date_harvest::VARCHAR, file, path, project_name, record_status, construction_status, site_status, design_status, meeting_minutes, cost_basis, pretender_package_type, posttender_package_type, pre_tender_complete, post_tender_complete, pre_tender_documents_reviewed, post_tender_documents_reviewed, date_site_purchase::VARCHAR, date_construction::VARCHAR, date_substantial_completion::VARCHAR, date_opening::VARCHAR, date_completion::VARCHAR, cost_total::VARCHAR, square_footage_new::DECIMAL(38,6)::VARCHAR, square_footage_reno::DECIMAL(38,6)::VARCHAR, comments)) AS _d FROM history) h
  QUALIFY row_number() OVER (PARTITION BY project_id ORDER BY date_harvest DESC NULLS LAST, date_meeting DESC NULLS LAST, seq DESC NULLS LAST, _d DESC) = 1) s

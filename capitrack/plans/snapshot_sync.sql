-- Insert, delete, update or unchanged between the snapshot before 2025-01-01 and now.
WITH t AS (SELECT * FROM (SELECT *, md5(concat_ws(chr(1), project_id, seq::VARCHAR, board_number::VARCHAR, date_meeting::VARCHAR, date_harvest::VARCHAR, file, path, project_name, record_status, construction_status, site_status, design_status, meeting_minutes, cost_basis, pretender_package_type, posttender_package_type, pre_tender_complete, post_tender_complete, pre_tender_documents_reviewed, post_tender_documents_reviewed, date_site_purchase::VARCHAR, date_construction::VARCHAR, date_substantial_completion::VARCHAR, date_opening::VARCHAR, date_completion::VARCHAR, cost_total::VARCHAR, square_footage_new::DECIMAL(38,6)::VARCHAR, square_footage_reno::DECIMAL(38,6)::VARCHAR, comments)) AS _d FROM history) h WHERE date_harvest < DATE '2025-01-01'
  QUALIFY row_number() OVER (PARTITION BY project_id
          ORDER BY date_harvest DESC NULLS LAST, date_meeting DESC NULLS LAST, seq DESC NULLS LAST, _d DESC) = 1),
s AS (SELECT * FROM (SELECT *, md5(concat_ws(chr(1), project_id, seq::VARCHAR, board_number::VARCHAR, date_meeting::VARCHAR, date_harvest::VARCHAR, file, path, project_name, record_status, construction_status, site_status, design_status, meeting_minutes, cost_basis, pretender_package_type, posttender_package_type, pre_tender_complete, post_tender_complete, pre_tender_documents_reviewed, post_tender_documents_reviewed, date_site_purchase::VARCHAR, date_construction::VARCHAR, date_substantial_completion::VARCHAR, date_opening::VARCHAR, date_completion::VARCHAR, cost_total::VARCHAR, square_footage_new::DECIMAL(38,6)::VARCHAR, square_footage_reno::DECIMAL(38,6)::VARCHAR, comments)) AS _d FROM history) h 
  QUALIFY row_number() OVER (PARTITION BY project_id
          ORDER BY date_harvest DESC NULLS LAST, date_meeting DESC NULLS LAST, seq DESC NULLS LAST, _d DESC) = 1)
SELECT coalesce(t.project_id, s.project_id) AS project_id,
  CASE WHEN t.project_id IS NULL THEN 'insert' WHEN s.project_id IS NULL THEN 'delete'
       WHEN t.seq IS NOT DISTINCT FROM s.seq AND t.board_number IS NOT DISTINCT FROM s.board_number AND t.date_meeting IS NOT DISTINCT FROM s.date_meeting AND t.date_harvest IS NOT DISTINCT FROM s.date_harvest AND t.file IS NOT DISTINCT FROM s.file AND t.path IS NOT DISTINCT FROM s.path AND t.project_name IS NOT DISTINCT FROM s.project_name AND t.record_status IS NOT DISTINCT FROM s.record_status AND t.construction_status IS NOT DISTINCT FROM s.construction_status AND t.site_status IS NOT DISTINCT FROM s.site_status AND t.design_status IS NOT DISTINCT FROM s.design_status AND t.meeting_minutes IS NOT DISTINCT FROM s.meeting_minutes AND t.cost_basis IS NOT DISTINCT FROM s.cost_basis AND t.pretender_package_type IS NOT DISTINCT FROM s.pretender_package_type AND t.posttender_package_type IS NOT DISTINCT FROM s.posttender_package_type AND t.pre_tender_complete IS NOT DISTINCT FROM s.pre_tender_complete AND t.post_tender_complete IS NOT DISTINCT FROM s.post_tender_complete AND t.pre_tender_documents_reviewed IS NOT DISTINCT FROM s.pre_tender_documents_reviewed AND t.post_tender_documents_reviewed IS NOT DISTINCT FROM s.post_tender_documents_reviewed AND t.date_site_purchase IS NOT DISTINCT FROM s.date_site_purchase AND t.date_construction IS NOT DISTINCT FROM s.date_construction AND t.date_substantial_completion IS NOT DISTINCT FROM s.date_substantial_completion AND t.date_opening IS NOT DISTINCT FROM s.date_opening AND t.date_completion IS NOT DISTINCT FROM s.date_completion AND t.cost_total IS NOT DISTINCT FROM s.cost_total AND t.square_footage_new IS NOT DISTINCT FROM s.square_footage_new AND t.square_footage_reno IS NOT DISTINCT FROM s.square_footage_reno AND t.comments IS NOT DISTINCT FROM s.comments THEN 'unchanged' ELSE 'update' END AS action,
  t.seq AS target_seq, s.seq AS source_seq
FROM t FULL OUTER JOIN s ON t.project_id = s.project_id

-- Monthly and basic rows of each workbook side by side; a missing project ID matches a missing one.
SELECT coalesce(m.path, b.path) AS path, CASE WHEN m.path IS NOT NULL THEN m.project_id ELSE b.project_id END AS project_id,
  m.seq AS monthly_seq, b.seq AS basic_seq, m.path IS NOT NULL AS monthly, b.path IS NOT NULL AS basic_info
FROM form_rows m FULL OUTER JOIN form_basic b ON m.path = b.path AND m.project_id IS NOT DISTINCT FROM b.project_id

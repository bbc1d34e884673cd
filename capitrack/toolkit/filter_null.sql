-- Form rows with a project and at least one milestone date.
SELECT path, seq, project_id FROM form_rows WHERE project_id IS NOT NULL AND NOT (date_site_purchase IS NULL AND date_construction IS NULL AND date_substantial_completion IS NULL AND date_opening IS NULL AND date_completion IS NULL)

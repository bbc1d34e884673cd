-- Any milestone after the meeting; all milestones known.
SELECT seq, project_id, date_meeting, (date_site_purchase > date_meeting OR date_construction > date_meeting OR date_substantial_completion > date_meeting OR date_opening > date_meeting OR date_completion > date_meeting) AS any_after_meeting, (date_site_purchase IS NOT NULL AND date_construction IS NOT NULL AND date_substantial_completion IS NOT NULL AND date_opening IS NOT NULL AND date_completion IS NOT NULL) AS all_known FROM history

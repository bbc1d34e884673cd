-- Key, milestone dates, status columns and cost of every history row.
SELECT project_id, date_meeting, record_status, construction_status, site_status, design_status, date_site_purchase, date_construction, date_substantial_completion, date_opening, date_completion, cost_total, square_footage_new FROM history

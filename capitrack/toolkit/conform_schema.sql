-- Basic-information rows in the projects layout.
SELECT TRY_CAST(project_id AS VARCHAR) AS project_id, NULL::VARCHAR AS parent_id, NULL::DECIMAL(6,1) AS board_number, NULL::VARCHAR AS board_name, TRY_CAST(project_name AS VARCHAR) AS project_name, TRY_CAST(project_name_official AS VARCHAR) AS project_name_official, TRY_CAST(project_type AS VARCHAR) AS project_type, TRY_CAST(project_category AS VARCHAR) AS project_category, NULL::VARCHAR AS ori_fy_drop, NULL::DATE AS date_ori, NULL::DATE AS date_atp, NULL::DECIMAL(18,2) AS funding_total, NULL::DECIMAL(18,2) AS funding_lp, NULL::DECIMAL(18,2) AS funding_cp, NULL::DECIMAL(18,2) AS funding_fdk, NULL::DECIMAL(18,2) AS funding_cc, NULL::DECIMAL(18,2) AS funding_eo, NULL::DECIMAL(18,2) AS funding_chr, NULL::INTEGER AS scope_otg_added, NULL::INTEGER AS scope_cc_spaces_added, TRY_CAST(location_address AS VARCHAR) AS location_address, TRY_CAST(location_city AS VARCHAR) AS location_city, TRY_CAST(location_postal_code AS VARCHAR) AS location_postal_code, TRY_CAST(location_latitude AS DOUBLE) AS location_latitude, TRY_CAST(location_longitude AS DOUBLE) AS location_longitude FROM form_basic

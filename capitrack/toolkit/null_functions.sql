-- Sign answers with N/A as missing, missing read as No, and name checks.
SELECT path, seq, project_id, CASE WHEN regexp_replace(sign_installed, '^\s+|\s+$', '', 'g') IS NULL OR NOT regexp_full_match(regexp_replace(sign_installed, '^\s+|\s+$', '', 'g'), '(?i)n/?a') THEN regexp_replace(sign_installed, '^\s+|\s+$', '', 'g') END AS sign_installed, coalesce(lower(CASE WHEN regexp_replace(sign_installed, '^\s+|\s+$', '', 'g') IS NULL OR NOT regexp_full_match(regexp_replace(sign_installed, '^\s+|\s+$', '', 'g'), '(?i)n/?a') THEN regexp_replace(sign_installed, '^\s+|\s+$', '', 'g') END) = 'yes', false) AS sign_yes,
  project_name_official IS NULL AS official_name_missing, project_name IS NOT DISTINCT FROM project_name_official AS names_identical FROM form_basic

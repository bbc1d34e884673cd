-- The older report under storage names.
SELECT * RENAME (project_catigory AS project_category, ori_sy AS ori_school_year, lp_funding AS funding_lp, cp_funding AS funding_cp, fdk_funding AS funding_fdk, cc_funding AS funding_cc, eo_funding AS funding_eo, chr_funding AS funding_chr, other_funding AS funding_other, total_funding AS funding_total) FROM period_report

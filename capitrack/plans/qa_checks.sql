-- Fourteen pass flags per current-period report row.
SELECT project_id,
  (ori_date IS NULL OR ori_date >= ori_date) AND (site_purchase_date IS NULL OR site_purchase_date >= ori_date)
  AND (atp_anticipated_date IS NULL OR atp_anticipated_date >= ori_date) AND (atp_date IS NULL OR atp_date >= ori_date)
  AND (construction_date IS NULL OR construction_date >= ori_date)
  AND (substantial_completion_date IS NULL OR substantial_completion_date >= ori_date)
  AND (opening_date IS NULL OR opening_date >= ori_date) AND (completion_date IS NULL OR completion_date >= ori_date)
    AS ori_not_earliest,
  construction_status IS NOT NULL AS status_present,
  atp_date IS NOT NULL OR atp_anticipated_date IS NOT NULL OR NOT regexp_matches(construction_status, 'Pre-Construction')
    AS atp_date_given,
  (construction_date IS NOT NULL AND substantial_completion_date IS NOT NULL AND opening_date IS NOT NULL
   AND completion_date IS NOT NULL)
  OR NOT (regexp_matches(construction_status, 'Construction') OR regexp_matches(construction_status, 'Complete '))
    AS dates_present,
  construction_date = least(construction_date, substantial_completion_date, opening_date, completion_date)
    AS construction_earliest,
  completion_date = greatest(construction_date, substantial_completion_date, completion_date) AS completion_latest,
  coalesce(building_cost IS NOT NULL OR fte_cost IS NOT NULL OR land_cost IS NOT NULL
           OR regexp_matches(construction_status, 'Cancel'), false) AS includes_cost,
  fdk_remaining <= fdk_funding AS fdk_remaining_ok,
  other_remaining <= other_funding AS other_remaining_ok,
  project_savings >= 0 AS savings_positive,
  regexp_matches(construction_status, '^Complete|Cancel|Purchase completed') OR spending_total_perc > 0.989
    OR net_total_remaining <= 0 AS remaining_perc_entered,
  project_savings <= gross_total_remaining AS savings_within_remaining,
  atp_anticipated_date > DATE '2022-08-31' AS atp_in_future,
  total_savings = project_savings AS savings_tab_correct
FROM period_report WHERE period = '2023-24'

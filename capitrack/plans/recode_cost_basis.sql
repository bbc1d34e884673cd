-- Known cost-basis spellings mapped to standard labels, others unchanged.
SELECT seq, project_id,
  CASE WHEN cost_basis IN ('Class A', 'Class A Estimate', 'Class B', 'Class B Estimate')
         THEN 'Based on Class A or B Cost Report'
       WHEN cost_basis IN ('Class D', 'Class D Estimate') THEN 'Based on Class C or lower Cost Report'
       WHEN cost_basis IN ('Par analogie aux coûts actuels des projets similaires',
                          'Par analogie avec les projets Kanata Sud et Barrhaven Sud') THEN 'Based on repeat design'
       WHEN cost_basis IN ('Based on Tender results', 'Tender Results') THEN 'Based on Tender Results'
       ELSE cost_basis END AS cost_basis
FROM history

-- Strict bucket sums of funding per (parent_id, board_number).
SELECT parent_id, board_number,
  CASE WHEN count(*) FILTER (WHERE project_type IN ('Addition','New Construction','Purchase','Retrofit') AND funding_total IS NULL) = 0
       THEN sum(funding_total) FILTER (WHERE project_type IN ('Addition','New Construction','Purchase','Retrofit')) END::DECIMAL(18,2) AS funding_construction,
  CASE WHEN count(*) FILTER (WHERE project_type = 'Demolition' AND funding_total IS NULL) = 0
       THEN sum(funding_total) FILTER (WHERE project_type = 'Demolition') END::DECIMAL(18,2) AS funding_demo,
  CASE WHEN count(*) FILTER (WHERE project_type = 'Land Acquisition' AND funding_total IS NULL) = 0
       THEN sum(funding_total) FILTER (WHERE project_type = 'Land Acquisition') END::DECIMAL(18,2) AS funding_site,
  CASE WHEN count(*) FILTER (WHERE (project_type IS NULL OR project_type NOT IN ('Addition','New Construction','Purchase','Retrofit','Demolition','Land Acquisition')) AND funding_total IS NULL) = 0
       THEN sum(funding_total) FILTER (WHERE project_type IS NULL OR project_type NOT IN ('Addition','New Construction','Purchase','Retrofit','Demolition','Land Acquisition')) END::DECIMAL(18,2) AS funding_other_projects
FROM projects GROUP BY parent_id, board_number

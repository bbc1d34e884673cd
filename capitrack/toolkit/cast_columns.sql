-- Areas and costs cast leniently.
SELECT path, seq, TRY_CAST(square_footage_new AS DOUBLE) AS square_footage_new, TRY_CAST(square_footage_reno AS DOUBLE) AS square_footage_reno, TRY_CAST(cost_land AS DECIMAL(18,2)) AS cost_land, TRY_CAST(cost_building AS DECIMAL(18,2)) AS cost_building, TRY_CAST(cost_total AS DECIMAL(18,2)) AS cost_total FROM form_rows

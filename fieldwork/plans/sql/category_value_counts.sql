SELECT 'land_cover' AS column_name, CAST(land_cover AS VARCHAR) AS value, count(*) AS rows FROM land_obs GROUP BY land_cover

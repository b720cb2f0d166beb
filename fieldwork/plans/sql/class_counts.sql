SELECT change, count(*) AS rows FROM land_obs GROUP BY change

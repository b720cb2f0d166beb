SELECT change, avg(slope) AS mean_slope FROM land_obs GROUP BY change

SELECT * FROM land_obs ORDER BY obs_id LIMIT 5

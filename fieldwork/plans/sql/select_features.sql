SELECT land_cover, slope, roads_dist, developped_dist, change FROM land_obs

SELECT 'obs_id' AS column_name, count(obs_id) AS count, avg(CAST(obs_id AS DOUBLE)) AS mean, stddev_samp(CAST(obs_id AS DOUBLE)) AS stddev, CAST(min(obs_id) AS DOUBLE) AS min, CAST(max(obs_id) AS DOUBLE) AS max FROM land_obs
UNION ALL
SELECT 'x' AS column_name, count(x) AS count, avg(CAST(x AS DOUBLE)) AS mean, stddev_samp(CAST(x AS DOUBLE)) AS stddev, CAST(min(x) AS DOUBLE) AS min, CAST(max(x) AS DOUBLE) AS max FROM land_obs
UNION ALL
SELECT 'y' AS column_name, count(y) AS count, avg(CAST(y AS DOUBLE)) AS mean, stddev_samp(CAST(y AS DOUBLE)) AS stddev, CAST(min(y) AS DOUBLE) AS min, CAST(max(y) AS DOUBLE) AS max FROM land_obs
UNION ALL
SELECT 'land_cover' AS column_name, count(land_cover) AS count, avg(CAST(land_cover AS DOUBLE)) AS mean, stddev_samp(CAST(land_cover AS DOUBLE)) AS stddev, CAST(min(land_cover) AS DOUBLE) AS min, CAST(max(land_cover) AS DOUBLE) AS max FROM land_obs
UNION ALL
SELECT 'slope' AS column_name, count(slope) AS count, avg(CAST(slope AS DOUBLE)) AS mean, stddev_samp(CAST(slope AS DOUBLE)) AS stddev, CAST(min(slope) AS DOUBLE) AS min, CAST(max(slope) AS DOUBLE) AS max FROM land_obs
UNION ALL
SELECT 'roads_dist' AS column_name, count(roads_dist) AS count, avg(CAST(roads_dist AS DOUBLE)) AS mean, stddev_samp(CAST(roads_dist AS DOUBLE)) AS stddev, CAST(min(roads_dist) AS DOUBLE) AS min, CAST(max(roads_dist) AS DOUBLE) AS max FROM land_obs
UNION ALL
SELECT 'developped_dist' AS column_name, count(developped_dist) AS count, avg(CAST(developped_dist AS DOUBLE)) AS mean, stddev_samp(CAST(developped_dist AS DOUBLE)) AS stddev, CAST(min(developped_dist) AS DOUBLE) AS min, CAST(max(developped_dist) AS DOUBLE) AS max FROM land_obs
UNION ALL
SELECT 'change' AS column_name, count(change) AS count, avg(CAST(change AS DOUBLE)) AS mean, stddev_samp(CAST(change AS DOUBLE)) AS stddev, CAST(min(change) AS DOUBLE) AS min, CAST(max(change) AS DOUBLE) AS max FROM land_obs
UNION ALL
SELECT 'year' AS column_name, count(year) AS count, avg(CAST(year AS DOUBLE)) AS mean, stddev_samp(CAST(year AS DOUBLE)) AS stddev, CAST(min(year) AS DOUBLE) AS min, CAST(max(year) AS DOUBLE) AS max FROM land_obs

WITH m AS (
  SELECT DISTINCT obs_id, land_cover, slope, roads_dist, developped_dist, change FROM land_obs
  WHERE land_cover IS NOT NULL AND slope IS NOT NULL AND roads_dist IS NOT NULL
    AND developped_dist IS NOT NULL AND change IS NOT NULL
),
s AS (
  SELECT *, CASE WHEN substr(md5('100:' || CAST(obs_id AS VARCHAR)), 1, 8) <= '4ccccccc' THEN 'test' ELSE 'train' END AS split
  FROM m
),
cats AS (
  SELECT land_cover,
         CAST(row_number() OVER (ORDER BY count(*) DESC, CAST(land_cover AS VARCHAR)) - 1 AS DOUBLE) AS land_cover_index,
         count(*) AS rows
  FROM s WHERE split = 'train' GROUP BY land_cover
),
k AS (SELECT count(*) AS n FROM cats),
onehot AS (
  SELECT land_cover, land_cover_index,
         list_transform(range((SELECT n FROM k) - 1), lambda i: CASE WHEN i = land_cover_index THEN 1.0 ELSE 0.0 END) AS vec
  FROM cats
),
enc AS (
  SELECT s.*, o.vec FROM s JOIN onehot o USING (land_cover)
),
sd AS (
  SELECT stddev_samp(slope) AS s1, stddev_samp(roads_dist) AS s2, stddev_samp(developped_dist) AS s3,
         min(slope) AS lo1, max(slope) AS hi1, min(roads_dist) AS lo2, max(roads_dist) AS hi2,
         min(developped_dist) AS lo3, max(developped_dist) AS hi3
  FROM s WHERE split = 'train'
)
SELECT obs_id, split, list_concat(vec, [slope, roads_dist, developped_dist]) AS features FROM enc

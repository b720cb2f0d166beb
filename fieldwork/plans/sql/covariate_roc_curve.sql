WITH m AS (
  SELECT DISTINCT obs_id, land_cover, slope, roads_dist, developped_dist, change FROM land_obs
  WHERE land_cover IS NOT NULL AND slope IS NOT NULL AND roads_dist IS NOT NULL
    AND developped_dist IS NOT NULL AND change IS NOT NULL
),
s AS (
  SELECT *, CASE WHEN substr(md5('100:' || CAST(obs_id AS VARCHAR)), 1, 8) <= '4ccccccc' THEN 'test' ELSE 'train' END AS split
  FROM m
),
c AS (
  SELECT -roads_dist AS score, count(*) FILTER (WHERE change = 1) AS pos, count(*) FILTER (WHERE change = 0) AS neg
  FROM m GROUP BY score
),
tot AS (SELECT sum(pos) AS P, sum(neg) AS N FROM c)
SELECT CAST(NULL AS DOUBLE) AS threshold, 0.0 AS fpr, 0.0 AS tpr
UNION ALL
SELECT score AS threshold,
       sum(neg) OVER (ORDER BY score DESC) / (SELECT N FROM tot) AS fpr,
       sum(pos) OVER (ORDER BY score DESC) / (SELECT P FROM tot) AS tpr
FROM c

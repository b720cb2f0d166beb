WITH m AS (
  SELECT DISTINCT obs_id, land_cover, slope, roads_dist, developped_dist, change FROM land_obs
  WHERE land_cover IS NOT NULL AND slope IS NOT NULL AND roads_dist IS NOT NULL
    AND developped_dist IS NOT NULL AND change IS NOT NULL
),
s AS (
  SELECT *, CASE WHEN substr(md5('100:' || CAST(obs_id AS VARCHAR)), 1, 8) <= '4ccccccc' THEN 'test' ELSE 'train' END AS split
  FROM m
),
long AS (
  SELECT 'slope' AS covariate, -slope AS score, change FROM m
  UNION ALL SELECT 'roads_dist', -roads_dist, change FROM m
  UNION ALL SELECT 'developped_dist', -developped_dist, change FROM m
),
c AS (
  SELECT covariate, score, count(*) FILTER (WHERE change = 1) AS pos, count(*) FILTER (WHERE change = 0) AS neg
  FROM long GROUP BY covariate, score
),
cum AS (
  SELECT *, coalesce(sum(pos) OVER (PARTITION BY covariate ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS pos_above
  FROM c
)
SELECT covariate, CAST(sum(pos + neg) AS BIGINT) AS rows, CAST(sum(pos) AS BIGINT) AS positives,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(neg * (pos_above + 0.5 * pos)) / (sum(pos) * sum(neg)) END AS auc
FROM cum GROUP BY covariate

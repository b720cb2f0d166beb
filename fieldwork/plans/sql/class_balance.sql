WITH r AS (
  SELECT change, CASE WHEN substr(md5('100:' || CAST(obs_id AS VARCHAR)), 1, 8) <= '4ccccccc' THEN 'test' ELSE 'train' END AS split
  FROM land_obs WHERE change IS NOT NULL
),
scopes AS (SELECT * FROM (VALUES ('all'), ('train'), ('test')) v(scope))
SELECT scope, count(r.change) AS rows, CAST(coalesce(sum(CASE WHEN r.change = 1 THEN 1 ELSE 0 END), 0) AS BIGINT) AS positives,
       CASE WHEN count(r.change) = 0 THEN NULL ELSE sum(CASE WHEN r.change = 1 THEN 1 ELSE 0 END) / count(r.change) END AS share
FROM scopes LEFT JOIN r ON scopes.scope = 'all' OR scopes.scope = r.split
GROUP BY scope

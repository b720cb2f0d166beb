SELECT land_cover, count(*) AS rows, CAST(sum(CASE WHEN change = 1 THEN 1 ELSE 0 END) AS BIGINT) AS positives,
       sum(CASE WHEN change = 1 THEN 1 ELSE 0 END) / count(*) AS rate
FROM land_obs WHERE change IS NOT NULL GROUP BY land_cover

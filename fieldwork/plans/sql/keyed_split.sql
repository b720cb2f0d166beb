SELECT obs_id,
       CASE WHEN substr(md5('100:' || CAST(obs_id AS VARCHAR)), 1, 8) <= '4ccccccc' THEN 'test' ELSE 'train' END AS split
FROM (SELECT DISTINCT obs_id FROM land_obs)

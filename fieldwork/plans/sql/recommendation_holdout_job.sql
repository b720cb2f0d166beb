WITH r AS (
  SELECT user_id, item_id, rating, substr(md5('100:' || user_id || ':' || item_id), 1, 8) <= '4ccccccc' AS test
  FROM user_ratings WHERE rating IS NOT NULL
),
train AS (SELECT * FROM r WHERE test IS NOT TRUE),
sims AS (
  SELECT a.item_id, b.item_id AS other,
         sum(a.rating * b.rating) / nullif(sqrt(sum(a.rating ** 2)) * sqrt(sum(b.rating ** 2)), 0) AS score
  FROM train a JOIN train b ON a.user_id = b.user_id AND a.item_id <> b.item_id
  GROUP BY ALL HAVING count(*) > 50
),
predicted AS (
  SELECT t.user_id, t.item_id, sum(s.score * k.rating) / sum(s.score) AS predicted
  FROM (SELECT DISTINCT user_id, item_id FROM r WHERE test) t
  JOIN sims s ON s.item_id = t.item_id AND s.score > 0.97
  JOIN train k ON k.user_id = t.user_id AND k.item_id = s.other
  GROUP BY ALL
)
SELECT r.item_id, count(*) AS test_rows, count(predicted) AS predicted_rows, avg(abs(predicted - rating)) AS mean_abs_error
FROM r LEFT JOIN predicted p ON p.user_id = r.user_id AND p.item_id = r.item_id
WHERE test GROUP BY r.item_id

SELECT 'user_id' AS column_name, count(user_id) AS count, avg(CAST(user_id AS DOUBLE)) AS mean, stddev_samp(CAST(user_id AS DOUBLE)) AS stddev, CAST(min(user_id) AS DOUBLE) AS min, CAST(max(user_id) AS DOUBLE) AS max FROM user_ratings
UNION ALL
SELECT 'item_id' AS column_name, count(item_id) AS count, avg(CAST(item_id AS DOUBLE)) AS mean, stddev_samp(CAST(item_id AS DOUBLE)) AS stddev, CAST(min(item_id) AS DOUBLE) AS min, CAST(max(item_id) AS DOUBLE) AS max FROM user_ratings
UNION ALL
SELECT 'rating' AS column_name, count(rating) AS count, avg(CAST(rating AS DOUBLE)) AS mean, stddev_samp(CAST(rating AS DOUBLE)) AS stddev, CAST(min(rating) AS DOUBLE) AS min, CAST(max(rating) AS DOUBLE) AS max FROM user_ratings

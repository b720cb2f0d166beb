WITH r AS (
  SELECT user_id, item_id, rating FROM user_ratings WHERE rating IS NOT NULL
),
item AS (
  SELECT item_id AS id FROM r GROUP BY item_id ORDER BY count(*) DESC, item_id LIMIT 1
),
pairs AS (
  SELECT a.item_id AS item_a, b.item_id AS item_b, a.rating AS x, b.rating AS y
  FROM r a JOIN r b ON a.user_id = b.user_id AND a.item_id < b.item_id
),
sims AS (
  SELECT item_a, item_b, count(*) AS strength,
         CASE WHEN sqrt(sum(x * x)) * sqrt(sum(y * y)) = 0 THEN 0.0
              ELSE sum(x * y) / (sqrt(sum(x * x)) * sqrt(sum(y * y))) END AS score
  FROM pairs GROUP BY item_a, item_b
),
nb AS (
  SELECT CASE WHEN item_a = (SELECT id FROM item) THEN item_b ELSE item_a END AS neighbour_id, score, strength
  FROM sims WHERE item_a = (SELECT id FROM item) OR item_b = (SELECT id FROM item)
),
good AS (
  SELECT * FROM nb WHERE score > 0.97 AND strength > 50
),
top AS (
  SELECT CAST(row_number() OVER (ORDER BY score DESC, strength DESC, neighbour_id) AS INTEGER) AS rank, neighbour_id, score, strength
  FROM good ORDER BY score DESC, strength DESC, neighbour_id LIMIT 10
)
SELECT item_a, item_b, x AS rating_a, y AS rating_b FROM pairs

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
),
cat AS (
  SELECT line_no, line, len(f) AS nf, f[1] AS f1, f[2] AS f2,
         CASE WHEN regexp_full_match(f[1], '[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS id
  FROM (
    SELECT line_no, line, string_split(txt, '|') AS f, txt
    FROM (
      SELECT line_no, line,
             decode(unhex(array_to_string(list_filter(
                 list_transform(range(CAST(len(hex(line)) / 2 AS BIGINT)), lambda i: substr(hex(line), CAST(2 * i + 1 AS BIGINT), 2)),
                 lambda p: p[1] < '8'), ''))) AS txt
      FROM catalog_lines
    )
  ) WHERE txt <> ''
),
parsed AS (
  SELECT line_no, line, (nf >= 2 AND id IS NOT NULL) AS valid,
         CASE WHEN nf >= 2 AND id IS NOT NULL THEN id END AS item_id,
         CASE WHEN nf >= 2 AND id IS NOT NULL THEN f2 END AS title
  FROM cat
),
titles AS (
  SELECT item_id, arg_max(title, line_no) AS title, max(line_no) AS line_no FROM parsed WHERE valid GROUP BY item_id
)
SELECT p.item_a, ta.title AS title_a, p.item_b, tb.title AS title_b, p.score, p.strength
FROM (SELECT * FROM sims WHERE (item_a = (SELECT id FROM item) OR item_b = (SELECT id FROM item)) AND score > 0.97 AND strength > 50) p
LEFT JOIN titles ta ON ta.item_id = p.item_a LEFT JOIN titles tb ON tb.item_id = p.item_b

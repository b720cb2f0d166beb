WITH b AS (
  SELECT DISTINCT ON (grid_id, year, block_col, block_row) * FROM cover_blocks
),
e AS (
  SELECT grid_id, year, block_col, block_row, width, unnest(cells) AS v, generate_subscripts(cells, 1) - 1 AS i FROM b
),
c AS (
  SELECT e.grid_id, e.year = g.start_year AS before, 256 * block_col + i % width AS px, 256 * block_row + i // width AS py, v
  FROM e JOIN cover_grids g ON g.grid_id = e.grid_id AND e.v <> g.nodata
),
developed AS (
  SELECT * FROM c WHERE before AND v BETWEEN 21 AND 24
),
-- The nearest developed cell of each column first, then the nearest over all columns.
upward AS (
  SELECT o.grid_id, o.px, o.py, min(abs(o.py - d.py)) AS dy
  FROM (SELECT DISTINCT d.grid_id, d.px, r.py FROM developed d JOIN (SELECT DISTINCT grid_id, py FROM c) r ON r.grid_id = d.grid_id) o
  JOIN developed d ON d.grid_id = o.grid_id AND d.px = o.px
  GROUP BY ALL
),
open AS (
  SELECT s.grid_id, s.px, s.py, s.v, CAST(t.v BETWEEN 21 AND 24 AS INTEGER) AS change
  FROM c s JOIN c t ON s.grid_id = t.grid_id AND s.px = t.px AND s.py = t.py AND s.before AND NOT t.before
  WHERE s.v NOT BETWEEN 21 AND 24
),
near AS (
  SELECT o.grid_id, o.px, o.py,
         min(((o.px - u.px) * g.cell_width) ** 2 + (u.dy * g.cell_height) ** 2) AS d2
  FROM open o JOIN cover_grids g ON g.grid_id = o.grid_id JOIN upward u ON u.grid_id = o.grid_id AND u.py = o.py
  GROUP BY ALL
)
SELECT o.grid_id, CAST(o.px AS BIGINT) AS px, CAST(o.py AS BIGINT) AS py,
       g.origin_x + (o.px + 0.5) * g.cell_width AS x, g.origin_y - (o.py + 0.5) * g.cell_height AS y,
       o.v AS land_cover, sqrt(n.d2) AS developped_dist, o.change
FROM open o JOIN cover_grids g ON g.grid_id = o.grid_id
LEFT JOIN near n ON n.grid_id = o.grid_id AND n.px = o.px AND n.py = o.py

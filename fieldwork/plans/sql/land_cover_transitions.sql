WITH b AS (
  SELECT DISTINCT ON (grid_id, year, block_col, block_row) * FROM cover_blocks
),
c AS (
  SELECT grid_id, year, block_col, block_row, unnest(cells) AS v, generate_subscripts(cells, 1) AS i FROM b
),
p AS (
  SELECT g.grid_id, s.v AS from_class, e.v AS to_class, g.cell_width * g.cell_height / 10000 AS ha
  FROM cover_grids g
  JOIN c s ON s.grid_id = g.grid_id AND s.year = g.start_year AND s.v <> g.nodata
  JOIN c e ON e.grid_id = g.grid_id AND e.year = g.end_year AND e.v <> g.nodata
          AND e.block_col = s.block_col AND e.block_row = s.block_row AND e.i = s.i
)
SELECT grid_id, from_class, to_class, count(*) AS cells, count(*) * any_value(ha) AS hectares,
       count(*) / sum(count(*)) OVER (PARTITION BY grid_id, from_class) AS from_share
FROM p GROUP BY grid_id, from_class, to_class

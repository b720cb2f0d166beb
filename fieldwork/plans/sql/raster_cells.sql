WITH b AS (
  SELECT DISTINCT ON (scene_id, block_col, block_row) * FROM raster_blocks
),
src AS (
  SELECT scene_id, 256 * block_col + (i % width) AS px, 256 * block_row + (i // width) AS py, v
  FROM (SELECT scene_id, block_col, block_row, width, unnest(cells) AS v, generate_subscripts(cells, 1) - 1 AS i FROM b)
),
cells AS (
  SELECT c.scene_id, c.px, c.py, CAST(c.v AS DOUBLE) AS value
  FROM src c JOIN raster_scenes s USING (scene_id)
  WHERE c.v IS NOT NULL AND c.v <> s.nodata AND c.px < s.cols AND c.py < s.rows
)
SELECT scene_id, px, py, value FROM cells

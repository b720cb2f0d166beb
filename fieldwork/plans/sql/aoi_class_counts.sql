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
SELECT a.aoi_id, c.scene_id, CAST(c.value AS INTEGER) AS value, count(*) AS cells
FROM cells c JOIN raster_scenes s USING (scene_id) JOIN aoi_shapes a ON (len(list_filter(range(len(a.ring)), lambda i: (a.ring[((i + 1) % len(a.ring)) + 1].x - a.ring[i + 1].x) * ((CASE WHEN s.crs = 'EPSG:3857' THEN degrees(2 * atan(exp((s.origin_y - (c.py + 0.5) * s.cell_height) / 6378137)) - pi() / 2) ELSE s.origin_y - (c.py + 0.5) * s.cell_height END) - a.ring[i + 1].y) - (a.ring[((i + 1) % len(a.ring)) + 1].y - a.ring[i + 1].y) * ((CASE WHEN s.crs = 'EPSG:3857' THEN degrees((s.origin_x + (c.px + 0.5) * s.cell_width) / 6378137) ELSE s.origin_x + (c.px + 0.5) * s.cell_width END) - a.ring[i + 1].x) = 0 AND (CASE WHEN s.crs = 'EPSG:3857' THEN degrees((s.origin_x + (c.px + 0.5) * s.cell_width) / 6378137) ELSE s.origin_x + (c.px + 0.5) * s.cell_width END) BETWEEN least(a.ring[i + 1].x, a.ring[((i + 1) % len(a.ring)) + 1].x) AND greatest(a.ring[i + 1].x, a.ring[((i + 1) % len(a.ring)) + 1].x) AND (CASE WHEN s.crs = 'EPSG:3857' THEN degrees(2 * atan(exp((s.origin_y - (c.py + 0.5) * s.cell_height) / 6378137)) - pi() / 2) ELSE s.origin_y - (c.py + 0.5) * s.cell_height END) BETWEEN least(a.ring[i + 1].y, a.ring[((i + 1) % len(a.ring)) + 1].y) AND greatest(a.ring[i + 1].y, a.ring[((i + 1) % len(a.ring)) + 1].y))) > 0 OR len(list_filter(range(len(a.ring)), lambda i: ((a.ring[i + 1].y > (CASE WHEN s.crs = 'EPSG:3857' THEN degrees(2 * atan(exp((s.origin_y - (c.py + 0.5) * s.cell_height) / 6378137)) - pi() / 2) ELSE s.origin_y - (c.py + 0.5) * s.cell_height END)) <> (a.ring[((i + 1) % len(a.ring)) + 1].y > (CASE WHEN s.crs = 'EPSG:3857' THEN degrees(2 * atan(exp((s.origin_y - (c.py + 0.5) * s.cell_height) / 6378137)) - pi() / 2) ELSE s.origin_y - (c.py + 0.5) * s.cell_height END))) AND (CASE WHEN s.crs = 'EPSG:3857' THEN degrees((s.origin_x + (c.px + 0.5) * s.cell_width) / 6378137) ELSE s.origin_x + (c.px + 0.5) * s.cell_width END) < (a.ring[((i + 1) % len(a.ring)) + 1].x - a.ring[i + 1].x) * ((CASE WHEN s.crs = 'EPSG:3857' THEN degrees(2 * atan(exp((s.origin_y - (c.py + 0.5) * s.cell_height) / 6378137)) - pi() / 2) ELSE s.origin_y - (c.py + 0.5) * s.cell_height END) - a.ring[i + 1].y) / (a.ring[((i + 1) % len(a.ring)) + 1].y - a.ring[i + 1].y) + a.ring[i + 1].x)) % 2 = 1)
GROUP BY a.aoi_id, c.scene_id, c.value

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
),
fp AS (
  SELECT scene_id, crs, origin_x, origin_y, cell_width, cell_height,
         CASE WHEN crs = 'EPSG:3857' THEN degrees(origin_x / 6378137) ELSE origin_x END AS lon0,
         CASE WHEN crs = 'EPSG:3857' THEN degrees((origin_x + cols * cell_width) / 6378137) ELSE origin_x + cols * cell_width END AS lon1,
         CASE WHEN crs = 'EPSG:3857' THEN degrees(2 * atan(exp((origin_y - rows * cell_height) / 6378137)) - pi() / 2) ELSE origin_y - rows * cell_height END AS lat0,
         CASE WHEN crs = 'EPSG:3857' THEN degrees(2 * atan(exp(origin_y / 6378137)) - pi() / 2) ELSE origin_y END AS lat1
  FROM raster_scenes
),
tx AS (
  SELECT scene_id, unnest(range(CAST(floor((lon0 + 180) / 360 * 2097152) AS BIGINT) - 2, CAST(floor((lon1 + 180) / 360 * 2097152) AS BIGINT) + 3)) AS X FROM fp
),
ty AS (
  SELECT scene_id, unnest(range(CAST(floor((1 - ln(tan(pi() / 4 + radians(lat1) / 2)) / pi()) / 2 * 2097152) AS BIGINT) - 2,
                                 CAST(floor((1 - ln(tan(pi() / 4 + radians(lat0) / 2)) / pi()) / 2 * 2097152) AS BIGINT) + 3)) AS Y FROM fp
),
gx AS (
  SELECT tx.scene_id, X, CAST(floor(((CASE WHEN fp.crs = 'EPSG:3857' THEN 6378137 * radians(360 * (X + 0.5) / 2097152 - 180) ELSE 360 * (X + 0.5) / 2097152 - 180 END) - fp.origin_x) / fp.cell_width) AS BIGINT) AS sx
  FROM tx JOIN fp USING (scene_id)
),
gy AS (
  SELECT ty.scene_id, Y, CAST(floor((fp.origin_y - (CASE WHEN fp.crs = 'EPSG:3857'
         THEN 6378137 * ln(tan(pi() / 4 + radians(degrees(2 * atan(exp(pi() * (1 - 2 * (Y + 0.5) / 2097152))) - pi() / 2)) / 2))
         ELSE degrees(2 * atan(exp(pi() * (1 - 2 * (Y + 0.5) / 2097152))) - pi() / 2) END)) / fp.cell_height) AS BIGINT) AS sy
  FROM ty JOIN fp USING (scene_id)
),
warped AS (
  SELECT c.scene_id, gx.X AS px, gy.Y AS py, c.value
  FROM cells c JOIN gx ON gx.scene_id = c.scene_id AND gx.sx = c.px JOIN gy ON gy.scene_id = c.scene_id AND gy.sy = c.py
),
masked AS (
  SELECT w.scene_id, w.px, w.py, w.value FROM warped w
  WHERE EXISTS (SELECT 1 FROM aoi_shapes a WHERE (len(list_filter(range(len(a.ring)), lambda i: (a.ring[((i + 1) % len(a.ring)) + 1].x - a.ring[i + 1].x) * (degrees(2 * atan(exp(pi() * (1 - 2 * (w.py + 0.5) / 2097152))) - pi() / 2) - a.ring[i + 1].y) - (a.ring[((i + 1) % len(a.ring)) + 1].y - a.ring[i + 1].y) * ((360 * (w.px + 0.5) / 2097152 - 180) - a.ring[i + 1].x) = 0 AND (360 * (w.px + 0.5) / 2097152 - 180) BETWEEN least(a.ring[i + 1].x, a.ring[((i + 1) % len(a.ring)) + 1].x) AND greatest(a.ring[i + 1].x, a.ring[((i + 1) % len(a.ring)) + 1].x) AND degrees(2 * atan(exp(pi() * (1 - 2 * (w.py + 0.5) / 2097152))) - pi() / 2) BETWEEN least(a.ring[i + 1].y, a.ring[((i + 1) % len(a.ring)) + 1].y) AND greatest(a.ring[i + 1].y, a.ring[((i + 1) % len(a.ring)) + 1].y))) > 0 OR len(list_filter(range(len(a.ring)), lambda i: ((a.ring[i + 1].y > degrees(2 * atan(exp(pi() * (1 - 2 * (w.py + 0.5) / 2097152))) - pi() / 2)) <> (a.ring[((i + 1) % len(a.ring)) + 1].y > degrees(2 * atan(exp(pi() * (1 - 2 * (w.py + 0.5) / 2097152))) - pi() / 2))) AND (360 * (w.px + 0.5) / 2097152 - 180) < (a.ring[((i + 1) % len(a.ring)) + 1].x - a.ring[i + 1].x) * (degrees(2 * atan(exp(pi() * (1 - 2 * (w.py + 0.5) / 2097152))) - pi() / 2) - a.ring[i + 1].y) / (a.ring[((i + 1) % len(a.ring)) + 1].y - a.ring[i + 1].y) + a.ring[i + 1].x)) % 2 = 1))
)
SELECT scene_id, px, py, value FROM masked

WITH fp AS (
  SELECT scene_id, crs, origin_x, origin_y, cell_width, cell_height,
         CASE WHEN crs = 'EPSG:3857' THEN degrees(origin_x / 6378137) ELSE origin_x END AS lon0,
         CASE WHEN crs = 'EPSG:3857' THEN degrees((origin_x + cols * cell_width) / 6378137) ELSE origin_x + cols * cell_width END AS lon1,
         CASE WHEN crs = 'EPSG:3857' THEN degrees(2 * atan(exp((origin_y - rows * cell_height) / 6378137)) - pi() / 2) ELSE origin_y - rows * cell_height END AS lat0,
         CASE WHEN crs = 'EPSG:3857' THEN degrees(2 * atan(exp(origin_y / 6378137)) - pi() / 2) ELSE origin_y END AS lat1
  FROM raster_scenes
)
SELECT scene_id, least(lon0, lon1) AS min_lon, least(lat0, lat1) AS min_lat, greatest(lon0, lon1) AS max_lon, greatest(lat0, lat1) AS max_lat FROM fp

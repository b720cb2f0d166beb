SELECT aoi_id, CAST(i - 1 AS INTEGER) AS vertex, 6378137 * radians(p.x) AS x, 6378137 * ln(tan(pi() / 4 + radians(p.y) / 2)) AS y
FROM (SELECT aoi_id, unnest(ring) AS p, generate_subscripts(ring, 1) AS i FROM aoi_shapes)

WITH r AS (
  SELECT raster_id, fire, x0 AS xmin, y0 - height * pixel_h AS ymin,
    CAST(ceil(width * pixel_w / 3000.0) AS BIGINT) AS nx, CAST(ceil(height * pixel_h / 3000.0) AS BIGINT) AS ny
  FROM raster_catalog WHERE layer = 'severity' AND width > 0 AND height > 0 AND pixel_w > 0 AND pixel_h > 0
),
grid AS (
  SELECT raster_id, fire, CAST(ix AS INTEGER) AS ix, CAST(iy AS INTEGER) AS iy,
    xmin + 3000.0 * ix + 1500.0 AS cx, ymin + 3000.0 * iy + 1500.0 AS cy
  FROM r, range(0, nx) AS gx(ix), range(0, ny) AS gy(iy)
)
SELECT g.raster_id, g.ix, g.iy, CAST(s.row AS INTEGER) AS row, CAST(s.col AS INTEGER) AS col,
  CASE WHEN s.inside THEN (
    SELECT CASE WHEN v IS NULL OR isnan(v) OR v = s.nodata THEN NULL ELSE v END
    FROM (SELECT t."values"[(s.row % s.tile_size) * s.tile_size + (s.col % s.tile_size) + 1] AS v
          FROM raster_tiles t WHERE t.raster_id = g.raster_id AND t.tile_row = s.row // s.tile_size AND t.tile_col = s.col // s.tile_size)
  ) END AS severity
FROM grid g JOIN (
  SELECT g2.raster_id, g2.ix, g2.iy, c.nodata, c.tile_size,
    CAST(floor((c.y0 - g2.cy) / c.pixel_h) AS BIGINT) AS row, CAST(floor((g2.cx - c.x0) / c.pixel_w) AS BIGINT) AS col,
    floor((c.y0 - g2.cy) / c.pixel_h) >= 0 AND floor((c.y0 - g2.cy) / c.pixel_h) < c.height
      AND floor((g2.cx - c.x0) / c.pixel_w) >= 0 AND floor((g2.cx - c.x0) / c.pixel_w) < c.width AS inside
  FROM grid g2 JOIN raster_catalog c USING (raster_id)
) s USING (raster_id, ix, iy)
